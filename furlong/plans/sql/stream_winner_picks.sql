-- uses: scored_starts
SELECT
    round_detail, current_day AS race_date, id, start_number, horse_name, mean_pred,
    target AS hit, field_size
FROM scored_starts
WHERE mean_pred_high_target = 1
