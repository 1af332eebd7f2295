-- uses: race_report_load, horse_roster_load, jockey_roster_load, trainer_roster_load
WITH
    race_starts AS (FROM race_report_load),
    horse_snapshots AS (FROM horse_roster_load),
    jockey_snapshots AS (FROM jockey_roster_load),
    trainer_snapshots AS (FROM trainer_roster_load)
-- include: training_extract
