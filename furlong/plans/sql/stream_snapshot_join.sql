SELECT
    s.id, horses.id AS horse_snapshot_id, jockeys.id AS jockey_snapshot_id, s.round,
    s.current_day AS race_date,
    horses.grade[-1]::INT AS horse_grade,
    weight_1 AS jockey_weight,
    horses.total_appearances AS total_horse_appearances,
    jockeys.total_appearances AS total_jockey_appearances
FROM race_starts AS s
JOIN horse_snapshots AS horses ON horses.name = s.horse_name AND horses.round = s.round
JOIN jockey_snapshots AS jockeys ON jockeys.name = s.jockey_name AND jockeys.round = s.round
WHERE regexp_full_match(horses.grade, '(?s).\d+') AND weight_1 <> 0
