-- Each runner's last well-formed line of every section, side by side.
-- uses: race_blocks, race_lines
WITH counted AS (
    SELECT * FROM race_lines
    WHERE start_number IS NOT NULL
    QUALIFY line_number = max(line_number) OVER (
        PARTITION BY report_id, block, section, start_number
    )
)
SELECT
    race_blocks.* EXCLUDE (header, sections),
    start_number,
    e.line_number AS entry_line, w.line_number AS weight_line, o.line_number AS odds_line,
    e.token[1]::INT AS goal_number,
    e.token[3] AS horse_name, e.token[4] AS horse_birth, e.token[5] AS horse_sex,
    e.token[6]::INT AS horse_age,
    e.token[7] AS burden,
    e.token[8] AS jockey_name, e.token[9] AS teacher_name,
    if(len(e.token) = 10, 0, e.token[11]::INT) AS rating,
    w.weighed.weight::INT AS horse_weight, w.weighed.diff::INT AS horse_weight_diff,
    w.weighed.record AS record,
    o.token[-2]::DOUBLE AS win_odd, o.token[-1]::DOUBLE AS place_odd,
    entry_line + weight_line + odds_line IS NOT NULL AS complete
FROM (FROM counted WHERE section = 'entry') AS e
FULL JOIN (FROM counted WHERE section = 'weight') AS w USING (report_id, block, start_number)
FULL JOIN (FROM counted WHERE section = 'odds') AS o USING (report_id, block, start_number)
JOIN race_blocks USING (report_id, block)
