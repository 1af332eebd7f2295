-- uses: report_downloads
WITH due AS (
    SELECT DISTINCT
        meet,
        round,
        unnest(['horse', 'jockey', 'trainer', 'race', 'race']) AS kind,
        DATE '2018-08-09' + 7 * round + unnest([0, 0, 0, 2, 3]) AS report_date
    FROM report_downloads
)
SELECT
    due.meet, due.kind, due.report_date, due.round,
    CASE
        WHEN count(report_id) = 0 THEN 'absent'
        WHEN count(body) = 0 THEN 'failed'
        WHEN bool_or(
            is_current AND (regexp_full_match(text, '[\t-\r\x85\pZ]*') OR text LIKE '<html%')
        ) THEN 'empty'
    END AS status,
    count(report_id) AS attempts
FROM due
LEFT JOIN report_downloads AS got
    ON (got.meet, got.kind, got.report_date) = (due.meet, due.kind, due.report_date)
    AND got.source = if(due.kind = 'race', 'race_reports', 'roster_reports')
GROUP BY ALL
HAVING status IS NOT NULL
