-- Every start with the probabilities of the saved final models and its race's pick.
-- uses: saved_model_scores
WITH wide AS (
    SELECT
        id,
        max(pred) FILTER (model = 0) AS pred0,
        max(pred) FILTER (model = 1) AS pred1,
        max(pred) FILTER (model = 2) AS pred2,
        (pred0 + pred1 + pred2) / 3 AS mean_pred
    FROM saved_model_scores
    GROUP BY id
)
SELECT
    race_starts.*,
    if(goal_number = 1, 1, 0) AS target,
    wide.* EXCLUDE (id),
    if(row_number() OVER (race ORDER BY mean_pred DESC, id) = 1, 1, 0) AS mean_pred_high_target,
    (count(*) OVER race)::INT AS field_size,
    CASE
        WHEN current_day >= '2019-01-06' AND current_day < '2021-12-31' THEN 'train'
        WHEN current_day >= '2022-01-01' AND current_day < '2022-12-31' THEN 'test'
    END AS split
FROM race_starts JOIN wide USING (id)
WINDOW race AS (PARTITION BY round_detail, current_day)
