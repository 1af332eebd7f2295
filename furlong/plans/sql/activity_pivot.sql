-- uses: race_day_calendar
WITH ranks AS (
    SELECT jockey_name, row_number() OVER (ORDER BY count(*) DESC, min(id)) AS k
    FROM race_starts
    WHERE jockey_name IS NOT NULL
    GROUP BY jockey_name
)
SELECT
    race_date, t,
    count(*) FILTER (k = 1) AS run_1,
    count(*) FILTER (k = 1 AND goal_number < 2) AS win_1,
    count(*) FILTER (k = 1 AND goal_number < 4) AS place_1,
    count(*) FILTER (k = 2) AS run_2,
    count(*) FILTER (k = 2 AND goal_number < 2) AS win_2,
    count(*) FILTER (k = 2 AND goal_number < 4) AS place_2,
    count(*) FILTER (k = 3) AS run_3,
    count(*) FILTER (k = 3 AND goal_number < 2) AS win_3,
    count(*) FILTER (k = 3 AND goal_number < 4) AS place_3,
    count(*) FILTER (k = 4) AS run_4,
    count(*) FILTER (k = 4 AND goal_number < 2) AS win_4,
    count(*) FILTER (k = 4 AND goal_number < 4) AS place_4,
    count(*) FILTER (k = 5) AS run_5,
    count(*) FILTER (k = 5 AND goal_number < 2) AS win_5,
    count(*) FILTER (k = 5 AND goal_number < 4) AS place_5,
    count(*) FILTER (k = 6) AS run_6,
    count(*) FILTER (k = 6 AND goal_number < 2) AS win_6,
    count(*) FILTER (k = 6 AND goal_number < 4) AS place_6,
    count(*) FILTER (k = 7) AS run_7,
    count(*) FILTER (k = 7 AND goal_number < 2) AS win_7,
    count(*) FILTER (k = 7 AND goal_number < 4) AS place_7,
    count(*) FILTER (k = 8) AS run_8,
    count(*) FILTER (k = 8 AND goal_number < 2) AS win_8,
    count(*) FILTER (k = 8 AND goal_number < 4) AS place_8,
    count(*) FILTER (k = 9) AS run_9,
    count(*) FILTER (k = 9 AND goal_number < 2) AS win_9,
    count(*) FILTER (k = 9 AND goal_number < 4) AS place_9,
    count(*) FILTER (k = 10) AS run_10,
    count(*) FILTER (k = 10 AND goal_number < 2) AS win_10,
    count(*) FILTER (k = 10 AND goal_number < 4) AS place_10
FROM race_starts
JOIN race_day_calendar ON race_date = current_day
LEFT JOIN ranks USING (jockey_name)
GROUP BY ALL
