-- uses: latest_snapshots, entity_starts
SELECT
    a.kind, a.name, a.round,
    b.total_appearances::BIGINT - a.total_appearances AS roster_starts,
    b.total_first_place::BIGINT - a.total_first_place AS roster_wins,
    count(s.id) AS stored_starts,
    count(*) FILTER (s.goal_number = 1) AS stored_wins
FROM latest_snapshots AS a
JOIN latest_snapshots AS b ON b.kind = a.kind AND b.name = a.name AND b.round = a.round + 1
LEFT JOIN entity_starts AS s ON s.kind = a.kind AND s.name = a.name AND s.round = a.round
WHERE roster_starts IS NOT NULL AND roster_wins IS NOT NULL
GROUP BY ALL
HAVING roster_starts <> stored_starts OR roster_wins <> stored_wins
