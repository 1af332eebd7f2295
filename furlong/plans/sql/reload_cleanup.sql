SELECT
    * EXCLUDE (content),
    count(*) OVER same_start AS copies,
    min(id) OVER same_start AS first_id,
    count(DISTINCT content) OVER same_start > 1 AS amended
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (id))) AS content FROM race_starts)
WINDOW same_start AS (
    PARTITION BY current_day, round_detail, start_number, if(start_number IS NULL, id, 0)
)
QUALIFY id = max(id) OVER same_start
