WITH gains AS (
    SELECT stage, model, feature, count(*) AS gain
    FROM tree_nodes
    WHERE feature IS NOT NULL
    GROUP BY ALL
),
survivors AS (
    SELECT gains.*
    FROM gains
    JOIN (SELECT stage, model, list_sum(max(gain, 5)) AS top_five FROM gains GROUP BY ALL)
        USING (stage, model)
    WHERE gain > top_five / 500
)
SELECT
    *,
    coalesce(
        (gain - min(gain) OVER own)
        / nullif(quantile_cont(gain, 0.95) OVER own - quantile_cont(gain, 0.05) OVER own, 0),
        1
    ) AS gain_z,
    (row_number() OVER (own ORDER BY gain DESC, feature))::INT AS rank
FROM survivors
WINDOW own AS (PARTITION BY stage, model)
