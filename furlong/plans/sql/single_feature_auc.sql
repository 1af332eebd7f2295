-- The AUC as the rank sum of the winners, ties sharing their mean rank.
-- uses: start_values
WITH ranks AS (
    SELECT
        feature,
        year(current_day)::INT AS year,
        goal_number IS NOT DISTINCT FROM 1 AS won,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM start_values
    WINDOW rising AS (PARTITION BY feature, year(current_day) ORDER BY coalesce(value, 0))
)
SELECT
    feature, year,
    count(*) FILTER (won) AS n_winners,
    count(*) FILTER (NOT won) AS n_losers,
    (avg(mean_rank) FILTER (won) - (n_winners + 1) / 2) / nullif(n_losers, 0) AS auc
FROM ranks
GROUP BY feature, year
