-- Every start walks every tree, one node at a time.
WITH RECURSIVE nodes AS (FROM tree_nodes WHERE stage = 'best'),
numbers AS (
    SELECT id AS start_id, COLUMNS([
        'id', 'round', 'round_detail', 'goal_number', 'distance', 'humidity', 'grade',
        'start_number', 'horse_age', 'burden_weight', 'rating', 'horse_weight', 'horse_weight_diff',
        'win_odd', 'place_odd'
    ])::DOUBLE
    FROM race_starts
),
finite AS (
    FROM numbers UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (start_id))))
    WHERE isfinite(value)
),
walk AS (
    SELECT id, nodes.* EXCLUDE (stage)
    FROM (SELECT id, unnest([0, 1, 2]) AS model FROM race_starts) JOIN nodes USING (model)
    WHERE node = 1
    UNION ALL
    SELECT id, nodes.* EXCLUDE (stage)
    FROM walk
    LEFT JOIN finite ON start_id = id AND finite.feature = walk.feature
    JOIN nodes ON nodes.model = walk.model AND nodes.tree = walk.tree
        AND nodes.node = 2 * walk.node + if(coalesce(value, 0) <= walk.threshold, 0, 1)
    WHERE walk.feature IS NOT NULL AND isfinite(walk.threshold)
),
reached AS (
    SELECT id, model, sum(leaf_value) AS total
    FROM walk
    WHERE feature IS NULL AND isfinite(leaf_value)
    GROUP BY ALL
)
SELECT
    id, model,
    coalesce(total, 0) AS raw_score,
    1 / (1 + exp(-raw_score)) AS pred,
    (row_number() OVER (
        PARTITION BY round_detail, current_day, model ORDER BY raw_score DESC, id
    ))::INT AS race_rank
FROM (SELECT *, unnest([0, 1, 2]) AS model FROM race_starts)
LEFT JOIN reached USING (id, model)
