-- uses: entity_starts, race_day_calendar, activity_panel
WITH rates AS (
    SELECT *, plc_sum / nullif(run_sum, 0) AS plc_rate, win_sum / nullif(run_sum, 0) AS win_rate
    FROM activity_panel
),
differences AS (
    SELECT
        kind, name, t,
        plc_rate - lag(plc_rate, 2) OVER days AS plc_rate_diff2,
        plc_rate - lag(plc_rate, 3) OVER days AS plc_rate_diff3,
        plc_rate - lag(plc_rate, 4) OVER days AS plc_rate_diff4,
        plc_rate - lag(plc_rate, 5) OVER days AS plc_rate_diff5,
        plc_rate - lag(plc_rate, 6) OVER days AS plc_rate_diff6,
        plc_rate - lag(plc_rate, 7) OVER days AS plc_rate_diff7,
        plc_rate - lag(plc_rate, 8) OVER days AS plc_rate_diff8,
        plc_rate - lag(plc_rate, 9) OVER days AS plc_rate_diff9,
        plc_rate - lag(plc_rate, 10) OVER days AS plc_rate_diff10,
        win_rate - lag(win_rate, 2) OVER days AS win_rate_diff2,
        win_rate - lag(win_rate, 3) OVER days AS win_rate_diff3,
        win_rate - lag(win_rate, 4) OVER days AS win_rate_diff4,
        win_rate - lag(win_rate, 5) OVER days AS win_rate_diff5,
        win_rate - lag(win_rate, 6) OVER days AS win_rate_diff6,
        win_rate - lag(win_rate, 7) OVER days AS win_rate_diff7,
        win_rate - lag(win_rate, 8) OVER days AS win_rate_diff8,
        win_rate - lag(win_rate, 9) OVER days AS win_rate_diff9,
        win_rate - lag(win_rate, 10) OVER days AS win_rate_diff10
    FROM rates
    WINDOW days AS (PARTITION BY kind, name ORDER BY t)
)
SELECT kind, name, race_date, t, coalesce(COLUMNS('_diff'), 0)
FROM (SELECT DISTINCT kind, name, race_date FROM entity_starts)
JOIN race_day_calendar USING (race_date)
LEFT JOIN differences USING (kind, name, t)
