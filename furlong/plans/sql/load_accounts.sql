-- uses: download_outcomes
WITH expected AS (
    SELECT 'race' AS kind, unnest(['loaded', 'malformed', 'superseded', 'unmatched']) AS outcome
    UNION ALL
    SELECT kind, unnest(['loaded', 'short', 'bad_date', 'bad_number'])
    FROM (VALUES ('horse'), ('jockey'), ('trainer')) AS kinds(kind)
)
SELECT
    kind || CASE
        WHEN outcome <> 'loaded' THEN '_line_rejects'
        WHEN kind = 'race' THEN '_starts'
        ELSE '_snapshots'
    END AS table_name,
    outcome,
    count(report_date) AS n_rows
FROM expected LEFT JOIN download_outcomes USING (kind, outcome)
GROUP BY ALL
