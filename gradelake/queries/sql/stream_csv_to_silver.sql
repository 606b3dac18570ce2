-- Clean CSV lines as they land; every non-blank line with its status and, if kept, values.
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
), judged AS (
    SELECT line_id, batch_id,
        CASE WHEN header_fields IS DISTINCT FROM 8 OR len(f) > 8 OR bad_score THEN 'rejected'
            WHEN f[6] IS NULL OR f[7] IS NULL OR f[8] IS NULL THEN 'dropped'
            ELSE 'kept' END AS status,
        CASE WHEN status = 'kept' THEN f END AS v
    FROM parsed LEFT JOIN files USING (batch_id) WHERE NOT blank
)
SELECT line_id, batch_id, status, v[1] AS gender, v[2] AS race_ethnicity,
    v[3] AS parental_education, v[4] AS lunch_type, v[5] AS test_preparation_course,
    v[6]::DOUBLE AS math_score, v[7]::DOUBLE AS reading_score, v[8]::DOUBLE AS writing_score
FROM judged
