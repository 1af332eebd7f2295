SELECT
    round_detail,
    current_day AS race_date,
    count(*) AS n_rows,
    count(DISTINCT start_number) AS runners,
    count(DISTINCT start_number) FILTER (goal_number = 1) AS winners,
    count(*) FILTER (coalesce(goal_number, 0) < 1) AS unfinished,
    max(goal_number) AS last_position,
    winners = 0 AS no_winner,
    winners > 1 AS dead_heat,
    count(start_number) > runners AS reloaded,
    coalesce(last_position > runners, false) AS incomplete
FROM race_starts
GROUP BY round_detail, current_day
HAVING no_winner OR dead_heat OR reloaded OR incomplete
