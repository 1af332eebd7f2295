-- Each start once per named participant.
SELECT *
FROM (
    SELECT
        unnest(['horse', 'jockey', 'trainer']) AS kind,
        unnest([horse_name, jockey_name, teacher_name]) AS name,
        current_day AS race_date,
        *
    FROM race_starts
)
WHERE name IS NOT NULL
