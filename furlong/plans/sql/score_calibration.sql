-- uses: winner_backtest
WITH tenths AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY mean_pred, id) - 1) // count(*) OVER () AS tenth
    FROM winner_backtest
)
SELECT
    tenth::INT + 1 AS decile,
    count(*) AS n_starts,
    count(*) FILTER (target = 1) AS wins,
    wins / n_starts AS win_rate,
    min(mean_pred) AS min_pred, max(mean_pred) AS max_pred, avg(mean_pred) AS avg_pred
FROM tenths
GROUP BY tenth
