-- uses: entity_daily_record
SELECT DISTINCT
    id,
    pre_horse_race_date, coalesce(COLUMNS('pre_horse_.*(cnt|rate)'), 0),
    pre_jockey_race_date, coalesce(COLUMNS('pre_jockey_.*(cnt|rate)'), 0),
    pre_trainer_race_date, coalesce(COLUMNS('pre_trainer_.*(cnt|rate)'), 0)
FROM race_starts
ASOF LEFT JOIN (
    SELECT COLUMNS(*) AS 'pre_horse_\0' FROM entity_daily_record WHERE kind = 'horse'
) ON pre_horse_name = horse_name AND pre_horse_race_date < current_day
ASOF LEFT JOIN (
    SELECT COLUMNS(*) AS 'pre_jockey_\0' FROM entity_daily_record WHERE kind = 'jockey'
) ON pre_jockey_name = jockey_name AND pre_jockey_race_date < current_day
ASOF LEFT JOIN (
    SELECT COLUMNS(*) AS 'pre_trainer_\0' FROM entity_daily_record WHERE kind = 'trainer'
) ON pre_trainer_name = teacher_name AND pre_trainer_race_date < current_day
