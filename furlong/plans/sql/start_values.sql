-- One row per start and numeric column; the value is null unless it is finite.
SELECT
    id, current_day, goal_number, feature,
    if(isfinite(printed), printed, NULL) AS value,
    current_day >= '2019-01-06' AND current_day < '2021-12-31' AS in_training
FROM race_starts UNPIVOT INCLUDE NULLS (printed FOR feature IN (
    distance, humidity, grade, start_number, horse_age, burden_weight, rating, horse_weight,
    horse_weight_diff, win_odd, place_odd
))
