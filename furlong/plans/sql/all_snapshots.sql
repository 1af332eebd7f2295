SELECT 'horse' AS kind, * FROM horse_snapshots
UNION ALL BY NAME
SELECT 'jockey' AS kind, * FROM jockey_snapshots
UNION ALL BY NAME
SELECT 'trainer' AS kind, * FROM trainer_snapshots
