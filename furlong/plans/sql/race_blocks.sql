-- The races of every download, superseded ones included.
-- uses: report_downloads
WITH cut AS (
    SELECT *, split(text, repeat('-', if(report_date < '2019-07-01', 94, 97))) AS segments
    FROM report_downloads
    WHERE source = 'race_reports'
),
opened AS (SELECT *, unnest(range(1, len(segments), 14)) AS opening FROM cut)
SELECT
    report_id, meet, report_date, round, is_current,
    (opening // 14 + 1)::INT AS block,
    segments[opening] AS header,
    nullif(regexp_extract(header, '주로:([^\t-\r\x85\pZ]{2})', 1), '') AS going,
    nullif(regexp_extract(header, '경주명 : ([^\t-\r\x85\pZ]{2})', 1), '') AS race_kind,
    nullif(regexp_extract(header, '(\d)등급', 1), '')::INT AS grade,
    nullif(regexp_extract(header, '(\d{4})M', 1), '')::INT AS distance,
    if(going = '불량', 20, nullif(regexp_extract(header, '(\d{1,2})%', 1), '')::INT) AS humidity,
    race_kind IS NOT DISTINCT FROM '일반' AS regular,
    [segments[opening + 2], segments[opening + 4], segments[opening + 6]] AS sections
FROM opened
