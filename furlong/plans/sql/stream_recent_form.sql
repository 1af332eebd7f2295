-- uses: entity_starts, race_day_calendar
WITH latest AS (FROM race_day_calendar WHERE t >= n_days - 10)
SELECT
    kind, name,
    (SELECT min(race_date) FROM latest) AS window_start,
    (SELECT max(race_date) FROM latest) AS window_end,
    count(*) AS run_sum,
    count(*) FILTER (goal_number < 2) AS win_sum,
    count(*) FILTER (goal_number < 4) AS plc_sum,
    win_sum / run_sum AS win_rate,
    plc_sum / run_sum AS plc_rate
FROM entity_starts SEMI JOIN latest USING (race_date)
GROUP BY kind, name
