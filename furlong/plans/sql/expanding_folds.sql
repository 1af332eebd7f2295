WITH repeated AS (
    SELECT
        *,
        unnest([1, 2, 3]) AS fold,
        unnest(['2019-10-05', '2020-07-03', '2021-04-01']::DATE[]) AS cut_date
    FROM race_starts
    WHERE current_day >= '2019-01-06' AND current_day < '2021-12-31'
)
SELECT
    fold, id, current_day AS race_date, cut_date,
    if(current_day < cut_date, 'train', 'validate') AS role,
    if(goal_number = 1, 1, 0) AS target
FROM repeated
