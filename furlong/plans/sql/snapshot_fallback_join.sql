-- uses: latest_snapshots
SELECT
    s.id, s.round,
    horse.id AS horse_snapshot_id, s.round - horse.round AS horse_weeks_old,
    horse.total_appearances AS total_horse_appearances,
    horse.total_first_place AS total_horse_first_place,
    jockey.id AS jockey_snapshot_id, s.round - jockey.round AS jockey_weeks_old,
    jockey.total_appearances AS total_jockey_appearances,
    jockey.total_first_place AS total_jockey_first_place,
    trainer.id AS trainer_snapshot_id, s.round - trainer.round AS trainer_weeks_old,
    trainer.total_appearances AS total_trainer_appearances,
    trainer.total_first_place AS total_trainer_first_place
FROM race_starts AS s
ASOF LEFT JOIN (FROM latest_snapshots WHERE kind = 'horse') AS horse
    ON horse.name = s.horse_name AND horse.round <= s.round
ASOF LEFT JOIN (FROM latest_snapshots WHERE kind = 'jockey') AS jockey
    ON jockey.name = s.jockey_name AND jockey.round <= s.round
ASOF LEFT JOIN (FROM latest_snapshots WHERE kind = 'trainer') AS trainer
    ON trainer.name = s.teacher_name AND trainer.round <= s.round
