-- Every distinct download with its text, and whether it is the current one of its file.
WITH fetched AS (
    SELECT DISTINCT 'race_reports' AS source, 'race' AS kind, * FROM race_reports
    UNION ALL BY NAME
    SELECT DISTINCT 'roster_reports' AS source, * FROM roster_reports
)
SELECT
    *,
    floor((report_date - DATE '2018-08-09') / 7)::INT AS round,
    regexp_matches(body, '(?s)<pre(\s[^>]*)?>.*</pre>') AS wrapped,
    if(wrapped, regexp_extract(body, '(?s)<pre(?:\s[^>]*)?>(.*?)</pre>', 1), body) AS text,
    body IS NOT NULL AND row_number() OVER (
        PARTITION BY source, kind, meet, report_date
        ORDER BY body IS NULL, fetched_at DESC, report_id DESC
    ) = 1 AS is_current
FROM fetched
