-- uses: race_report_load
WITH incoming AS (
    FROM race_report_load QUALIFY id = max(id) OVER (PARTITION BY current_day, horse_name)
),
overwritten AS (
    SELECT incoming.* REPLACE (stored.id AS id, stored.round_detail AS round_detail)
    FROM race_starts AS stored JOIN incoming USING (current_day, horse_name)
),
updated AS (FROM overwritten EXCEPT FROM race_starts),
known_races AS (
    SELECT incoming.round_detail, min(stored.round_detail) AS stored_race
    FROM race_starts AS stored JOIN incoming USING (current_day, horse_name)
    GROUP BY ALL
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'kept' FROM race_starts ANTI JOIN updated USING (id)
UNION ALL
SELECT
    incoming.* REPLACE (
        id + (SELECT coalesce(max(id), 0) FROM race_starts) AS id,
        coalesce(
            stored_race, round_detail + (SELECT coalesce(max(round_detail), 0) FROM race_starts)
        ) AS round_detail
    ),
    'inserted'
FROM incoming
ANTI JOIN race_starts USING (current_day, horse_name)
LEFT JOIN known_races USING (round_detail)
