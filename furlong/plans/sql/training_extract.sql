SELECT
    s.id, s.round_detail, s.current_day AS race_date,
    s.horse_name AS horse, s.jockey_name AS jockey, s.teacher_name AS trainer,
    s.goal_number AS position_at_finish,
    s.distance, s.start_number, s.horse_age, s.burden_weight, s.horse_weight, s.horse_weight_diff,
    if(s.humidity BETWEEN 0 AND 4, 1, 0) AS course_condition_1,
    if(s.humidity BETWEEN 5 AND 9, 1, 0) AS course_condition_2,
    if(s.humidity BETWEEN 10 AND 14, 1, 0) AS course_condition_3,
    if(s.humidity BETWEEN 15 AND 19, 1, 0) AS course_condition_4,
    if(s.humidity >= 20, 1, 0) AS course_condition_5,
    horses.* LIKE '%_horse_%',
    jockeys.* LIKE '%_jockey_%',
    trainers.* LIKE '%_trainer_%',
    horses.grade[-1]::INT AS horse_grade,
    trainers.age AS trainer_age, trainers.carrer_day AS trainer_career,
    jockeys.age AS jockey_age, jockeys.carrer_day AS jockey_career, weight_1 AS jockey_weight,
    coalesce(birth_place = '한', false)::INT AS birth_korea,
    coalesce(birth_place = '한(포)', false)::INT AS birth_other,
    coalesce(gender = '수', false)::INT AS male,
    coalesce(gender = '암', false)::INT AS female,
    coalesce(gender = '거', false)::INT AS castration,
    coalesce(birth_place = '미', false)::INT AS birth_america,
    age_day, horses.rating,
    if(s.goal_number = 1, 1, 0) AS win,
    s.win_odd, s.place_odd,
    60 * try_cast(regexp_extract(record, '^(\d+):\d+\.\d+$', 1) AS DOUBLE)
        + try_cast(regexp_extract(record, ':(\d+)', 1) AS DOUBLE)
        + try_cast(regexp_extract(record, '\.(\d+)', 1) AS DOUBLE) / 10 AS total_seconds
FROM race_starts AS s
JOIN (
    SELECT *, COLUMNS('(total|yearly)_(.*)') AS '\1_horse_\2'
    FROM horse_snapshots
    WHERE regexp_full_match(grade, '(?s).\d+')
) AS horses ON horses.name = s.horse_name AND horses.round = s.round
JOIN (
    SELECT *, COLUMNS('(total|yearly)_(.*)') AS '\1_jockey_\2'
    FROM jockey_snapshots
    WHERE weight_1 <> 0
) AS jockeys ON jockeys.name = s.jockey_name AND jockeys.round = s.round
LEFT JOIN (
    SELECT *, COLUMNS('(total|yearly)_(.*)') AS '\1_trainer_\2' FROM trainer_snapshots
) AS trainers ON trainers.name = s.teacher_name AND trainers.round = s.round
