-- uses: entity_starts, reload_cleanup
SELECT
    kind, name,
    count(*) AS runs,
    count(goal_number) AS cnt,
    count(*) FILTER (goal_number < 2) AS win_cnt,
    count(*) FILTER (goal_number < 4) AS place_cnt,
    win_cnt / greatest(cnt, 1) AS win_rate,
    place_cnt / greatest(cnt, 1) AS place_rate,
    max(race_date) AS last_day
FROM entity_starts SEMI JOIN reload_cleanup USING (id)
GROUP BY kind, name
