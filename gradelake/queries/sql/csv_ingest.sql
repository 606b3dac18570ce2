-- The typed records of every readable CSV delivery; unreadable ones are logged and left out.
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
SELECT batch_id, source_file, f[1] AS gender, f[2] AS race_ethnicity, f[3] AS parental_education,
    f[4] AS lunch_type, f[5] AS test_preparation_course, TRY_CAST(f[6] AS DOUBLE) AS math_score,
    TRY_CAST(f[7] AS DOUBLE) AS reading_score, TRY_CAST(f[8] AS DOUBLE) AS writing_score
FROM files JOIN parsed USING (batch_id)
WHERE header_fields = 8 AND NOT blank
    AND batch_id NOT IN (SELECT batch_id FROM parsed WHERE len(f) > 8 OR bad_score)
