-- uses: roster_lines
SELECT
    kind, meet, report_date AS current_day, line_number, report_id, round,
    token[1] AS name,
    dates[1] AS birth_date,
    numbers[1] AS total_appearances, numbers[2] AS total_first_place,
    numbers[3] AS total_second_place, numbers[4] AS total_third_place,
    numbers[5] AS yearly_appearances, numbers[6] AS yearly_first_place,
    numbers[7] AS yearly_second_place, numbers[8] AS yearly_third_place,
    if(kind = 'horse', token[2], NULL) AS birth_place,
    if(kind = 'horse', token[3], NULL) AS gender,
    if(kind = 'horse', token[6], NULL) AS grade,
    if(kind = 'horse', greatest(report_date - birth_date, 0), NULL)::INT AS age_day,
    if(kind = 'horse', numbers[9], NULL) AS rating,
    if(kind = 'horse', NULL, numbers[9]) AS age,
    dates[2] AS debut_date,
    (report_date - debut_date)::INT AS carrer_day,
    numbers[10] AS weight_1,
    numbers[11] AS weight_2
FROM roster_lines
WHERE reason IS NULL
