-- uses: start_values
WITH scaled AS (
    SELECT
        id, feature,
        min(value) FILTER (in_training) OVER (PARTITION BY feature) AS low,
        max(value) FILTER (in_training) OVER (PARTITION BY feature) AS high,
        coalesce((value - low) / nullif(high - low, 0), 0) AS x
    FROM start_values
    QUALIFY current_day >= '2022-01-01'
)
SELECT
    id,
    max(x) FILTER (feature = 'distance') AS distance,
    max(x) FILTER (feature = 'humidity') AS humidity,
    max(x) FILTER (feature = 'grade') AS grade,
    max(x) FILTER (feature = 'start_number') AS start_number,
    max(x) FILTER (feature = 'horse_age') AS horse_age,
    max(x) FILTER (feature = 'burden_weight') AS burden_weight,
    max(x) FILTER (feature = 'rating') AS rating,
    max(x) FILTER (feature = 'horse_weight') AS horse_weight,
    max(x) FILTER (feature = 'horse_weight_diff') AS horse_weight_diff,
    max(x) FILTER (feature = 'win_odd') AS win_odd,
    max(x) FILTER (feature = 'place_odd') AS place_odd,
    (count(*) FILTER (x < 0 OR x > 1))::INT AS n_outside
FROM scaled
GROUP BY id
