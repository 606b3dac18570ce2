-- Create the four gold tables, copy the present rows in, and describe every stored column.
WITH wide AS (
    SELECT 'dim_demographics' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM dim_demographics
    UNION ALL BY NAME
    SELECT 'dim_interventions' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM dim_interventions
    UNION ALL BY NAME
    SELECT 'fact_scores' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fact_scores
    UNION ALL BY NAME
    SELECT 'at_risk_log' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM at_risk_log
), filled AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, row_count))
    INTO NAME column_name VALUE filled_count
)
SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal,
    CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
        WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type,
    ordinal_position = 1 OR table_name LIKE 'dim%' OR column_name IN ('batch_id', 'load_date')
        AS required,
    CASE WHEN column_name = 'parental_education' THEN 100
        WHEN column_name = 'source_file' THEN 255
        WHEN column_name = 'model_version' THEN 64
        WHEN c.data_type = 'VARCHAR' AND column_name <> 'batch_id' THEN 50 END AS max_length,
    row_count, filled_count
FROM filled JOIN information_schema.columns c USING (table_name, column_name)
