-- Every line of a current roster but blanks and titles, with the reason if it cannot be loaded.
-- uses: report_downloads
WITH lines AS (
    SELECT
        kind, meet, report_date, report_id, round,
        unnest(split(text, chr(10))) AS line,
        generate_subscripts(split(text, chr(10)), 1)::INT AS line_number
    FROM report_downloads
    WHERE is_current AND kind IN ('horse', 'jockey', 'trainer')
),
tokenised AS (SELECT *, regexp_extract_all(line, '[^\t-\r\x85\pZ]+') AS token FROM lines),
located AS (
    SELECT
        *,
        if(kind = 'horse', [token[4]], [token[3], token[5]]) AS printed_dates,
        -- The eight counters, then a horse's rating or a person's age and weights.
        CASE
            WHEN kind = 'jockey' THEN token[8:15] || [token[4], token[6], token[7]]
            WHEN kind = 'trainer' THEN token[6:13] || [token[4]]
            WHEN len(token) <> 21 AND regexp_full_match(token[-11], '[+-]?\d{1,9}')
                THEN token[-11:-4] || [token[-2]]
            ELSE token[-10:-3] || ['0']
        END AS printed_numbers
    FROM tokenised
    WHERE len(token) > 0
        AND NOT (kind = 'jockey' AND line LIKE '%기수명%')
        AND NOT (kind = 'trainer' AND line LIKE '%조교사명%')
)
SELECT
    *,
    [
        if(regexp_full_match(x, '\d{4}/\d{1,2}/\d{1,2}') AND x >= '0001', try_cast(x AS DATE), NULL)
        FOR x IN printed_dates
    ] AS dates,
    [if(regexp_full_match(x, '[+-]?\d{1,9}'), x::INT, NULL) FOR x IN printed_numbers] AS numbers,
    CASE
        WHEN len(token) < CASE kind WHEN 'horse' THEN 10 WHEN 'jockey' THEN 15 ELSE 13 END
            THEN 'short'
        WHEN list_count(dates) < len(dates) THEN 'bad_date'
        WHEN list_count(numbers) < len(numbers) THEN 'bad_number'
    END AS reason
FROM located
