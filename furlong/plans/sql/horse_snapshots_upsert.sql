-- uses: horse_roster_load
WITH incoming AS (FROM horse_roster_load QUALIFY id = max(id) OVER (PARTITION BY name, round)),
stored AS (
    FROM horse_snapshots WHERE name IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY name, round)
),
updated AS (
    SELECT incoming.* REPLACE (stored.id AS id) FROM stored JOIN incoming USING (name, round)
    EXCEPT FROM stored
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN updated USING (id)
UNION ALL
SELECT * REPLACE (id + (SELECT coalesce(max(id), 0) FROM horse_snapshots) AS id), 'inserted'
FROM incoming ANTI JOIN stored USING (name, round)
