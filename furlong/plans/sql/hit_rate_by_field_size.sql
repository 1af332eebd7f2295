-- uses: scored_starts
SELECT
    coalesce(runners, 0) AS field_size,
    count(*) AS races,
    count(*) FILTER (target = 1) AS hits,
    hits / races AS hit_rate,
    avg(1 / runners) AS chance_rate
FROM (SELECT * RENAME (field_size AS runners) FROM scored_starts)
WHERE split = 'test' AND mean_pred_high_target = 1
GROUP BY ROLLUP (runners)
HAVING races > 0
