-- uses: entity_starts, race_day_calendar, activity_panel
SELECT
    kind, name, race_date, t,
    coalesce(COLUMNS(['run', 'win', 'place', 'run_sum', 'win_sum', 'plc_sum']), 0),
    coalesce(win_sum / nullif(run_sum, 0), 0) AS win_rate,
    coalesce(plc_sum / nullif(run_sum, 0), 0) AS plc_rate
FROM (SELECT DISTINCT kind, name, race_date FROM entity_starts)
JOIN race_day_calendar USING (race_date)
LEFT JOIN activity_panel USING (kind, name, race_date, t)
