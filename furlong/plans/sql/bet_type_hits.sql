-- uses: scored_starts
WITH runners AS (
    FROM scored_starts
    WHERE split = 'test'
    QUALIFY start_number IS NULL
        OR id = max(id) OVER (PARTITION BY round_detail, current_day, start_number)
),
choices AS (
    SELECT
        count(*) AS field,
        list(goal_number ORDER BY mean_pred DESC, id) AS finishes,
        finishes[1] AS a, finishes[2] AS b, finishes[3] AS c
    FROM runners
    GROUP BY round_detail, current_day
)
SELECT
    bet_type,
    count(field) AS races,
    count(*) FILTER (CASE bet_type
        WHEN 'win' THEN a = 1
        WHEN 'place' THEN a IN (1, 2, 3)
        WHEN 'quinella' THEN (a = 1 AND b = 2) OR (a = 2 AND b = 1)
        WHEN 'quinella_place' THEN a IN (1, 2, 3) AND b IN (1, 2, 3)
        WHEN 'exacta' THEN a = 1 AND b = 2
        WHEN 'trio' THEN 1 IN (a, b, c) AND 2 IN (a, b, c) AND 3 IN (a, b, c)
        WHEN 'trifecta' THEN a = 1 AND b = 2 AND c = 3
    END) AS hits,
    hits / nullif(races, 0) AS hit_rate
FROM (
    VALUES ('win', 1), ('place', 1), ('quinella', 2), ('quinella_place', 2), ('exacta', 2),
        ('trio', 3), ('trifecta', 3)
) AS bets(bet_type, needs)
LEFT JOIN choices ON field >= needs
GROUP BY bet_type
