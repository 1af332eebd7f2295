-- The starts of every download, superseded ones included.
-- uses: race_runners
SELECT
    is_current, entry_line, meet, block, report_id, round, distance, humidity, grade, goal_number,
    start_number, horse_name, horse_birth, horse_sex, horse_age,
    split_part(burden, '.', 1)::INT + (split_part(burden, '.', 2) >= '5')::INT AS burden_weight,
    jockey_name, teacher_name, rating, horse_weight, horse_weight_diff, record,
    report_date AS current_day, win_odd, place_odd
FROM race_runners
WHERE regular AND complete
