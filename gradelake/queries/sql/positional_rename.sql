-- Every waiting record's fields as text, named by position, with its width and any surplus.
WITH split AS (
    SELECT *, trim(line_text, ' ') = '' AS blank,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS written,
        [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END FOR x IN written] AS raw
    FROM bronze_lines
), fields AS (
    SELECT *, [nullif(x, '') FOR x IN raw] AS f FROM split WHERE NOT blank
)
SELECT line_id, batch_id, f[1] AS gender, f[2] AS race_ethnicity, f[3] AS parental_education,
    f[4] AS lunch_type, f[5] AS test_preparation_course, f[6] AS math_score,
    f[7] AS reading_score, f[8] AS writing_score, len(raw)::INTEGER AS fields,
    if(len(raw) > 8, array_to_string(written[9:], ','), NULL) AS surplus_text
FROM fields
