-- uses: all_snapshots, entity_starts
SELECT
    kind, name, round,
    count(*) AS copies,
    count(DISTINCT content) AS versions,
    min(id) AS first_id,
    max(id) AS last_id,
    (
        SELECT count(*) FROM entity_starts AS e
        WHERE e.kind = s.kind AND e.name = s.name AND e.round = s.round
    ) AS n_starts
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (id))) AS content FROM all_snapshots) AS s
WHERE name IS NOT NULL
GROUP BY kind, name, round
HAVING copies > 1
