SELECT
    (row_number() OVER (ORDER BY current_day) - 1)::INT AS t,
    current_day AS race_date,
    (count(*) OVER ())::INT AS n_days
FROM race_starts
GROUP BY current_day
