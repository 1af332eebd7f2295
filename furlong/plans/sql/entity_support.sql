-- uses: entity_starts
SELECT
    kind, name,
    len(days) AS n_starts,
    days[1] AS first_day,
    days[-1] AS last_day,
    len(days) >= 10 AS qualifies,
    days[10] AS tenth_day,
    coalesce(list_position(days, days[10]) - 1, 0)::BIGINT AS lookahead_rows
FROM (SELECT kind, name, list(race_date ORDER BY race_date) AS days FROM entity_starts GROUP BY ALL)
