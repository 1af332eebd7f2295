-- uses: training_extract
SELECT * FROM training_extract WHERE race_date >= '2022-01-01' AND race_date < '2022-12-31'
