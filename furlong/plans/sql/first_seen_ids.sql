-- uses: entity_starts
WITH numbers AS (
    SELECT kind, name, row_number() OVER (PARTITION BY kind ORDER BY min(id)) AS number
    FROM entity_starts
    GROUP BY kind, name
)
SELECT DISTINCT
    id,
    coalesce((SELECT number FROM numbers WHERE kind = 'horse' AND name = horse_name), 0)
        AS horse_id,
    coalesce((SELECT number FROM numbers WHERE kind = 'jockey' AND name = jockey_name), 0)
        AS jockey_id,
    coalesce((SELECT number FROM numbers WHERE kind = 'trainer' AND name = teacher_name), 0)
        AS trainer_id
FROM race_starts
