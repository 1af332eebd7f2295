-- uses: entity_starts, entity_daily_record, race_day_calendar
WITH recent AS (
    SELECT
        kind, name,
        count(*) FILTER (t >= n_days - 10) AS run_sum,
        count(*) FILTER (t >= n_days - 10 AND goal_number < 2) AS win_sum,
        count(*) FILTER (t >= n_days - 10 AND goal_number < 4) AS plc_sum,
        win_sum / nullif(run_sum, 0) AS win_rate,
        plc_sum / nullif(run_sum, 0) AS plc_rate
    FROM entity_starts JOIN race_day_calendar USING (race_date)
    WHERE n_days >= 10
    GROUP BY kind, name
    HAVING count(*) >= 10
),
latest AS (
    SELECT kind, name, COLUMNS(* EXCLUDE (kind, name)) AS 'pre_\0'
    FROM entity_daily_record
    QUALIFY race_date = max(race_date) OVER (PARTITION BY kind, name)
)
SELECT latest.*, coalesce(COLUMNS(recent.* EXCLUDE (kind, name)), 0)
FROM latest LEFT JOIN recent USING (kind, name)
