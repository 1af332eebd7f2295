-- uses: race_blocks
SELECT
    row_number() OVER (ORDER BY report_date, meet, block) AS round_detail,
    meet, report_date, block, round, going, race_kind, grade, distance, humidity, regular
FROM race_blocks
WHERE is_current
