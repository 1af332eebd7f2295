WITH favourites AS (
    FROM race_starts
    WHERE win_odd BETWEEN 1 AND 10000
    QUALIFY row_number() OVER (PARTITION BY round_detail, current_day ORDER BY win_odd, id) = 1
)
SELECT
    date_trunc('month', current_day)::DATE AS month,
    count(*) AS races,
    count(id) AS bets,
    count(*) FILTER (goal_number = 1) AS hits,
    hits / races AS hit_rate,
    sum(if(goal_number = 1, win_odd, 0)) / nullif(bets, 0) AS return_rate
FROM (SELECT DISTINCT round_detail, current_day FROM race_starts)
LEFT JOIN favourites USING (round_detail, current_day)
GROUP BY month
