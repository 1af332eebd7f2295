-- uses: jockey_roster_load, trainer_roster_load
SELECT 'jockey' AS kind, * REPLACE (
    row_number() OVER (ORDER BY id) + (SELECT coalesce(max(id), 0) FROM jockey_snapshots) AS id
)
FROM (FROM jockey_roster_load QUALIFY id = max(id) OVER (PARTITION BY name, round))
ANTI JOIN jockey_snapshots USING (name, round)
UNION ALL BY NAME
SELECT 'trainer' AS kind, * REPLACE (
    row_number() OVER (ORDER BY id) + (SELECT coalesce(max(id), 0) FROM trainer_snapshots) AS id
)
FROM (FROM trainer_roster_load QUALIFY id = max(id) OVER (PARTITION BY name, round))
ANTI JOIN trainer_snapshots USING (name, round)
