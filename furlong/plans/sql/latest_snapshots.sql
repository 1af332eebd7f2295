-- uses: all_snapshots
SELECT * FROM all_snapshots
WHERE name IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY kind, name, round)
