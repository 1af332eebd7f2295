-- uses: training_extract
WITH measures AS (
    SELECT COLUMNS(* EXCLUDE (id, round_detail, race_date, horse, jockey, trainer))::DOUBLE
    FROM training_extract
)
SELECT
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (isfinite(value) IS NOT TRUE) AS n_missing,
    count(*) FILTER (value = 0) AS n_zero,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    min_value IS NOT DISTINCT FROM max_value AS is_constant
FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
