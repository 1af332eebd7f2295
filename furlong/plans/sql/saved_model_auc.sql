-- The AUC as the rank sum of the winners, ties sharing their mean rank.
-- uses: scored_starts
WITH ranks AS (
    SELECT split, scorer, target, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM scored_starts UNPIVOT (score FOR scorer IN (pred0, pred1, pred2, mean_pred))
    WHERE split IS NOT NULL
    WINDOW rising AS (PARTITION BY split, scorer ORDER BY score)
)
SELECT
    split, scorer,
    count(*) FILTER (target = 1) AS n_winners,
    count(*) FILTER (target = 0) AS n_losers,
    (avg(mean_rank) FILTER (target = 1) - (n_winners + 1) / 2) / nullif(n_losers, 0) AS auc
FROM ranks
GROUP BY split, scorer
