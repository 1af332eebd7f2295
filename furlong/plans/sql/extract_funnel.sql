WITH matches AS (
    SELECT
        round,
        (SELECT count(*) FROM horse_snapshots WHERE name = horse_name AND round = s.round)
            AS horses,
        (
            SELECT count(*) FROM horse_snapshots
            WHERE name = horse_name AND round = s.round AND regexp_full_match(grade, '(?s).\d+')
        ) AS graded,
        (SELECT count(*) FROM jockey_snapshots WHERE name = jockey_name AND round = s.round)
            AS jockeys,
        (
            SELECT count(*) FROM jockey_snapshots
            WHERE name = jockey_name AND round = s.round AND weight_1 <> 0
        ) AS weighed,
        (SELECT count(*) FROM trainer_snapshots WHERE name = teacher_name AND round = s.round)
            AS trainers
    FROM race_starts AS s
),
classified AS (
    SELECT *, list_position([horses, graded, jockeys, weighed, 0], 0) AS step FROM matches
)
SELECT
    round,
    count(*) AS n_starts,
    count(*) FILTER (step = 1) AS no_horse,
    count(*) FILTER (step = 2) AS bad_grade,
    count(*) FILTER (step = 3) AS no_jockey,
    count(*) FILTER (step = 4) AS bad_weight,
    count(*) FILTER (step = 5) AS kept,
    count(*) FILTER (step = 5 AND trainers = 0) AS no_trainer,
    sum(graded * weighed * greatest(trainers, 1))::BIGINT AS extract_rows
FROM classified
GROUP BY round
