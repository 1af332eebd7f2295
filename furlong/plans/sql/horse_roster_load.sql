-- uses: stream_roster_load
SELECT
    row_number() OVER (ORDER BY current_day, meet, line_number) AS id,
    round, name, birth_date, birth_place, gender, grade, total_appearances, total_first_place,
    total_second_place, total_third_place, yearly_appearances, yearly_first_place,
    yearly_second_place, yearly_third_place, age_day, current_day, rating
FROM stream_roster_load
WHERE kind = 'horse'
