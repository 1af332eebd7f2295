-- uses: report_downloads, download_starts
WITH pairs AS (
    SELECT
        report_id, meet, report_date,
        lag(report_id) OVER (PARTITION BY meet, report_date ORDER BY fetched_at, report_id)
            AS previous_report_id
    FROM report_downloads
    WHERE source = 'race_reports' AND body IS NOT NULL
    QUALIFY previous_report_id IS NOT NULL
),
packed AS (
    SELECT
        report_id, block, start_number,
        struct_pack(*COLUMNS(* EXCLUDE (is_current, entry_line, report_id))) AS start
    FROM download_starts
),
earlier AS (
    SELECT pairs.report_id, block, start_number, start
    FROM packed JOIN pairs ON packed.report_id = previous_report_id
)
SELECT
    report_id, block, start_number, previous_report_id, meet, report_date,
    CASE WHEN earlier.start IS NULL THEN 'added' WHEN packed.start IS NULL THEN 'removed'
        ELSE 'amended' END AS change,
    earlier.start.goal_number AS old_goal_number, packed.start.goal_number AS new_goal_number,
    earlier.start.win_odd AS old_win_odd, packed.start.win_odd AS new_win_odd
FROM packed
FULL JOIN earlier USING (report_id, block, start_number)
JOIN pairs USING (report_id)
WHERE earlier.start IS DISTINCT FROM packed.start
