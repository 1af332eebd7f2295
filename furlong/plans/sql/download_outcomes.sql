-- A row without an outcome for every current download, and one for each row or reject that it gives.
-- uses: report_downloads, download_starts, race_line_rejects, roster_lines
SELECT kind, meet, report_date, report_id, NULL AS outcome
FROM report_downloads
WHERE is_current AND (source = 'race_reports' OR kind IN ('horse', 'jockey', 'trainer'))
UNION ALL
SELECT 'race', meet, current_day, NULL, 'loaded' FROM download_starts WHERE is_current
UNION ALL
SELECT 'race', meet, report_date, NULL, reason FROM race_line_rejects
UNION ALL
SELECT kind, meet, report_date, NULL, coalesce(reason, 'loaded') FROM roster_lines
