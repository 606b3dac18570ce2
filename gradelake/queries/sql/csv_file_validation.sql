-- Which waiting files have a wrong header or malformed lines, before anything is loaded.
WITH markers AS (
    -- Texts that stand for a missing value.
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS missing
), split AS (
    SELECT *, trim(line_text, ' ') = '' AS blank,
        [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
         FOR x IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS raw
    FROM bronze_lines
), parsed AS (
    SELECT split.*,
        [CASE WHEN NOT list_contains(missing, x) THEN x END FOR x IN raw] AS f,
        len([x FOR x IN raw[6:8] IF NOT list_contains(missing, x) AND NOT (
            regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))]) > 0 AS bad_score
    FROM split, markers
), files AS (
    SELECT *,
        len(regexp_extract_all(',' || ltrim(header_line, chr(65279)), ',("(?:[^"]|"")*"|[^,]*)'))
            AS header_fields
    FROM deliveries WHERE header_line IS NOT NULL
)
SELECT batch_id, source_file, header_fields::INTEGER AS header_fields,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT blank) AS records,
    count(*) FILTER (NOT blank AND len(f) < 8) AS short_lines,
    count(*) FILTER (len(f) > 8) AS wide_lines,
    count(*) FILTER (bad_score) AS bad_score_lines,
    files.header_fields = 8 AND wide_lines = 0 AND bad_score_lines = 0 AS readable
FROM files LEFT JOIN parsed USING (batch_id)
GROUP BY batch_id, source_file, files.header_fields
