-- uses: download_starts, race_headers
SELECT
    row_number() OVER (ORDER BY round_detail, entry_line) AS id,
    s.round,
    round_detail,
    s.* EXCLUDE (is_current, entry_line, meet, block, report_id, round)
FROM download_starts AS s
JOIN race_headers AS h ON (h.meet, h.report_date, h.block) = (s.meet, s.current_day, s.block)
WHERE is_current
