-- uses: start_features
WITH known_before AS (
    SELECT COLUMNS(lambda name: NOT (
        name IN ('position_at_finish', 'win', 'place', 'total_seconds')
        OR name IN ('win_odd', 'place_odd', 'birth_america', 'age_day', 'rating')
        OR regexp_full_match(name, '(horse|jockey|trainer)(.*(cnt|rate).*)?')
        OR regexp_full_match(name, 'pre11_.*_(win|place)|pre_.*_race_date')
    ))
    FROM start_features
)
SELECT
    id, round_detail, race_date, target,
    CASE
        WHEN race_date >= '2019-01-06' AND race_date < '2021-12-31' THEN 'train'
        WHEN race_date >= '2022-01-01' AND race_date < '2022-12-31' THEN 'test'
    END AS split,
    coalesce(
        (
            COLUMNS(* EXCLUDE (id, round_detail, race_date, target))::DOUBLE
            - min(COLUMNS(* EXCLUDE (id, round_detail, race_date, target))) OVER ()
        ) / nullif(
            (max(COLUMNS(* EXCLUDE (id, round_detail, race_date, target))) OVER ())::DOUBLE
            - min(COLUMNS(* EXCLUDE (id, round_detail, race_date, target))) OVER (),
            0
        ),
        0
    )
FROM known_before
QUALIFY split IS NOT NULL
