-- uses: entity_starts
WITH daily AS (
    SELECT
        kind, name, race_date,
        count(goal_number) AS cnt,
        count(*) FILTER (goal_number < 2) AS win_cnt,
        count(*) FILTER (goal_number < 4) AS place_cnt
    FROM entity_starts
    GROUP BY ALL
)
SELECT
    *,
    (sum(cnt) OVER so_far)::BIGINT AS cnt_cumsum,
    sum(win_cnt) OVER so_far / greatest(cnt_cumsum, 1) AS win_rate,
    sum(place_cnt) OVER so_far / greatest(cnt_cumsum, 1) AS place_rate
FROM daily
WINDOW so_far AS (PARTITION BY kind, name ORDER BY race_date)
