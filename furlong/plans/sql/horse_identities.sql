WITH keys AS (
    SELECT name, nullif(translate(
        regexp_replace(nfc_normalize(name), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ), '') AS name_key
    FROM (SELECT name FROM horse_snapshots UNION SELECT horse_name FROM race_starts)
),
listed AS (
    SELECT name_key, birth_date, round, min(id) OVER (PARTITION BY name_key, birth_date) AS horse_key
    FROM horse_snapshots JOIN keys USING (name)
    WHERE birth_date <= current_day
),
starts AS (SELECT s.*, name_key FROM race_starts AS s LEFT JOIN keys ON name = horse_name),
candidates AS (
    SELECT
        id, horse_key, birth_date,
        coalesce(floor((current_day - birth_date) / 365) = horse_age, false) AS of_age,
        max(listed.round) AS last_listed
    FROM starts JOIN listed USING (name_key)
    WHERE listed.round <= starts.round
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY id ORDER BY of_age DESC, last_listed DESC) = 1 AS remains
    FROM candidates
)
SELECT
    id, name_key,
    count(remains) AS n_candidates,
    CASE count(*) FILTER (remains) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END
        AS status,
    if(status = 'resolved', min(horse_key) FILTER (remains), NULL) AS horse_key,
    if(status = 'resolved', min(birth_date) FILTER (remains), NULL) AS birth_date
FROM starts LEFT JOIN ranked USING (id)
GROUP BY id, name_key
