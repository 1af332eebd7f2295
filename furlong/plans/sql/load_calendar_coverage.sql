-- uses: all_snapshots
WITH due_days AS (
    SELECT
        day::DATE AS day,
        unnest(CASE
            WHEN dayname(day) = 'Thursday' THEN ['horse', 'jockey', 'trainer']
            WHEN dayname(day) IN ('Saturday', 'Sunday') THEN ['race']
        END) AS kind,
        true AS listed
    FROM generate_series(DATE '2018-08-08', DATE '2023-12-31', INTERVAL 1 DAY) AS days(day)
),
loaded AS (
    SELECT kind, current_day AS day, name, round AS stored_round FROM all_snapshots
    UNION ALL
    SELECT 'race', current_day, horse_name, round FROM race_starts
)
SELECT
    kind, day, round,
    count(listed) > 0 AS due,
    count(stored_round) AS n_rows,
    count(DISTINCT name) AS n_names,
    count(*) FILTER (stored_round <> round) AS wrong_round
FROM (
    SELECT *, floor((day - DATE '2018-08-09') / 7)::INT AS round
    FROM due_days FULL JOIN loaded USING (kind, day)
)
GROUP BY ALL
