-- uses: scored_starts
SELECT
    id, round_detail, current_day AS race_date, target, pred0, pred1, pred2, mean_pred,
    mean_pred_high_target
FROM scored_starts
WHERE split = 'test'
