-- uses: stream_roster_load
SELECT
    row_number() OVER (ORDER BY current_day, meet, line_number) AS id,
    round, name, birth_date, age, debut_date, weight_1, weight_2, total_appearances,
    total_first_place, total_second_place, total_third_place, yearly_appearances,
    yearly_first_place, yearly_second_place, yearly_third_place, carrer_day, current_day
FROM stream_roster_load
WHERE kind = 'jockey'
