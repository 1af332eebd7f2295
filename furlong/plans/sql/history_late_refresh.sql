-- uses: entity_daily_record, race_starts_upsert
WITH refreshed AS (
    WITH race_starts AS (FROM race_starts_upsert)
    -- include: entity_daily_record
)
SELECT
    kind, name, race_date,
    CASE WHEN stored.cnt IS NULL THEN 'added' ELSE 'changed' END AS change,
    differing.* EXCLUDE (kind, name, race_date)
FROM (FROM refreshed EXCEPT FROM entity_daily_record) AS differing
LEFT JOIN entity_daily_record AS stored USING (kind, name, race_date)
UNION ALL BY NAME
SELECT kind, name, race_date, 'removed' AS change
FROM entity_daily_record ANTI JOIN refreshed USING (kind, name, race_date)
