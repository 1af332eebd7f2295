-- Every file's current download, with its numbers of rows and of rejected lines.
-- uses: download_outcomes
SELECT
    kind, meet, report_date, max(report_id) AS report_id,
    count(*) FILTER (outcome = 'loaded') AS n_rows,
    count(*) FILTER (outcome = 'malformed') AS n_malformed,
    count(*) FILTER (outcome = 'superseded') AS n_superseded,
    count(*) FILTER (outcome = 'unmatched') AS n_unmatched,
    count(*) FILTER (outcome = 'short') AS n_short,
    count(*) FILTER (outcome = 'bad_date') AS n_bad_date,
    count(*) FILTER (outcome = 'bad_number') AS n_bad_number
FROM download_outcomes
GROUP BY ALL
