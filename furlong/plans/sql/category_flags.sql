SELECT
    id,
    if(distance = 1000, 1, 0) AS distance_1000,
    if(distance = 1200, 1, 0) AS distance_1200,
    if(distance = 1300, 1, 0) AS distance_1300,
    if(distance = 1400, 1, 0) AS distance_1400,
    if(distance = 1600, 1, 0) AS distance_1600,
    if(distance = 1700, 1, 0) AS distance_1700,
    if(distance = 1800, 1, 0) AS distance_1800,
    if(distance = 1900, 1, 0) AS distance_1900,
    if(distance = 2000, 1, 0) AS distance_2000,
    if(distance = 2300, 1, 0) AS distance_2300,
    if(humidity BETWEEN 0 AND 4, 1, 0) AS course_condition_1,
    if(humidity BETWEEN 5 AND 9, 1, 0) AS course_condition_2,
    if(humidity BETWEEN 10 AND 14, 1, 0) AS course_condition_3,
    if(humidity BETWEEN 15 AND 19, 1, 0) AS course_condition_4,
    if(humidity >= 20, 1, 0) AS course_condition_5,
    if(horse_birth = '한', 1, 0) AS birth_korea,
    if(horse_birth = '미', 1, 0) AS birth_america,
    if(horse_birth = '한(포)', 1, 0) AS birth_other,
    if(horse_sex = '수', 1, 0) AS male,
    if(horse_sex = '암', 1, 0) AS female,
    if(horse_sex = '거', 1, 0) AS castration
FROM race_starts
