-- Every non-blank line of a section. Only a well-formed one has a start number.
-- uses: race_blocks
WITH segments AS (
    SELECT
        report_id, block,
        unnest(['entry', 'weight', 'odds']) AS section,
        unnest(sections) AS text
    FROM race_blocks
),
lines AS (
    SELECT
        report_id, block, section,
        unnest(split(text, chr(10))) AS line,
        generate_subscripts(split(text, chr(10)), 1)::INT AS line_number
    FROM segments
)
SELECT
    *,
    regexp_replace(line, '[\t-\r\x85\pZ]', ' ', 'g') AS spaced,
    regexp_extract_all(spaced, '[^ ]+') AS token,
    regexp_extract(
        spaced,
        ' +\d+ +(\d+) +(?:\S+|\S+ \S+) +(-?\d+)\( *([+-]?\d+)\) +(\d+:\d+\.\d+) +',
        ['gate', 'weight', 'diff', 'record']
    ) AS weighed,
    CASE
        WHEN section = 'entry' AND len(token) >= 10 AND regexp_full_match(
            concat_ws(' ', token[1], token[2], token[6], coalesce(token[11], '0'), token[7]),
            '([+-]?\d{1,9} ){4}\d{1,9}(\.\d+)?'
        ) THEN token[2]
        WHEN section = 'weight' AND regexp_full_match(
            concat_ws(' ', weighed['gate'], weighed['weight'], weighed['diff'], ''),
            '([+-]?\d{1,9} ){3}'
        ) THEN weighed['gate']
        WHEN section = 'odds' AND regexp_full_match(
            concat_ws(' ', token[2], token[-2], token[-1]), '[+-]?\d{1,9}( \d{1,9}(\.\d+)?){2}'
        ) THEN token[2]
    END::INT AS start_number
FROM lines
WHERE len(token) > 0
