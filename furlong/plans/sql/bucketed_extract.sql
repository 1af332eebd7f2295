-- uses: training_extract
SELECT * FROM training_extract
