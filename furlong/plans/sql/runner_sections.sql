-- uses: race_runners
SELECT
    meet, report_date, block, start_number, entry_line, weight_line, odds_line, goal_number,
    horse_name, horse_birth, horse_sex, horse_age, burden::DOUBLE AS burden_weight, jockey_name,
    teacher_name, rating, horse_weight, horse_weight_diff, record, win_odd, place_odd
FROM race_runners
WHERE is_current
