-- uses: file_tallies
SELECT
    1 AS run, kind, report_date,
    count(*) AS files_changed,
    0::BIGINT AS rows_before,
    sum(n_rows)::BIGINT AS rows_after,
    sum(COLUMNS('^n_(malformed|superseded|unmatched|short|bad_date|bad_number)$'))::BIGINT
FROM file_tallies
GROUP BY kind, report_date
