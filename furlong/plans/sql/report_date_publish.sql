-- uses: file_tallies
WITH first_races AS (
    FROM race_reports
    QUALIFY rank() OVER (PARTITION BY meet, report_date ORDER BY fetched_at, report_id) = 1
),
first_rosters AS (
    FROM roster_reports
    QUALIFY rank() OVER (PARTITION BY kind, meet, report_date ORDER BY fetched_at, report_id) = 1
),
after_one AS (
    WITH race_reports AS (FROM first_races WHERE epoch(fetched_at) < epoch(DATE '2022-01-01')),
    roster_reports AS (FROM first_rosters WHERE epoch(fetched_at) < epoch(DATE '2022-01-01'))
    -- include: file_tallies
),
after_two AS (
    WITH race_reports AS (FROM first_races), roster_reports AS (FROM first_rosters)
    -- include: file_tallies
),
states AS (
    SELECT 1 AS run, * FROM after_one
    UNION ALL SELECT 2, * FROM after_two
    UNION ALL SELECT 3, * FROM file_tallies
),
compared AS (
    SELECT
        *,
        report_id IS DISTINCT FROM lag(report_id) OVER of_file AS changed,
        lag(n_rows, 1, 0) OVER of_file AS earlier_rows
    FROM states
    WINDOW of_file AS (PARTITION BY kind, meet, report_date ORDER BY run)
)
SELECT
    run, kind, report_date,
    count(*) FILTER (changed) AS files_changed,
    sum(earlier_rows)::BIGINT AS rows_before,
    sum(n_rows)::BIGINT AS rows_after,
    sum(
        changed::INT * COLUMNS('^n_(malformed|superseded|unmatched|short|bad_date|bad_number)$')
    )::BIGINT
FROM compared
GROUP BY run, kind, report_date
HAVING files_changed > 0
