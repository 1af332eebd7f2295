-- uses: report_downloads
SELECT source, report_id, kind, meet, report_date, round, wrapped, text
FROM report_downloads
WHERE body <> ''
