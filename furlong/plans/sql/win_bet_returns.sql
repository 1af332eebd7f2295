-- uses: scored_starts
WITH picks AS (
    SELECT *, win_odd BETWEEN 1 AND 10000 AS bet
    FROM scored_starts
    WHERE split = 'test' AND mean_pred_high_target = 1
),
days AS (
    SELECT
        current_day AS race_date,
        count(*) FILTER (bet) AS bets,
        count(*) FILTER (bet AND target = 1) AS hits,
        sum(if(bet AND target = 1, round(100 * win_odd::DECIMAL(15, 9)), 0))::BIGINT AS payout,
        payout - 100 * bets AS profit
    FROM picks
    GROUP BY current_day
),
running AS (SELECT *, (sum(profit) OVER (ORDER BY race_date))::BIGINT AS balance FROM days)
SELECT *, greatest(max(balance) OVER (ORDER BY race_date), 0) - balance AS drawdown FROM running
