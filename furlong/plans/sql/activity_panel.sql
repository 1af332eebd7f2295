-- Every entity with ten starts on every race day, with its totals over the ten days before.
-- uses: entity_starts, race_day_calendar
WITH grid AS (
    SELECT kind, name, unnest((SELECT list(race_date) FROM race_day_calendar)) AS race_date
    FROM (SELECT kind, name FROM entity_starts GROUP BY ALL HAVING count(*) >= 10)
),
filled AS (
    SELECT
        kind, name, race_date, t,
        count(id) AS run,
        count(*) FILTER (goal_number < 2) AS win,
        count(*) FILTER (goal_number < 4) AS place
    FROM grid
    JOIN race_day_calendar USING (race_date)
    LEFT JOIN entity_starts USING (kind, name, race_date)
    GROUP BY ALL
)
SELECT
    *,
    if(t >= 10, sum(run) OVER ten_days, NULL)::BIGINT AS run_sum,
    if(t >= 10, sum(win) OVER ten_days, NULL)::BIGINT AS win_sum,
    if(t >= 10, sum(place) OVER ten_days, NULL)::BIGINT AS plc_sum
FROM filled
WINDOW ten_days AS (PARTITION BY kind, name ORDER BY t ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
