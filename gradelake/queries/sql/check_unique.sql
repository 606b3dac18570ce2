-- Whether the primary and natural keys of the present and the old warehouse are unique.
WITH keys(table_name, key_kind, sizes) AS (
    SELECT 'dim_demographics', 'primary', ARRAY(SELECT count(*) FROM dim_demographics
        GROUP BY demographic_id)
    UNION ALL
    SELECT 'dim_interventions', 'primary', ARRAY(SELECT count(*) FROM dim_interventions
        GROUP BY intervention_id)
    UNION ALL
    SELECT 'fact_scores', 'primary', ARRAY(SELECT count(*) FROM fact_scores
        GROUP BY student_id)
    UNION ALL
    SELECT 'at_risk_log', 'primary', ARRAY(SELECT count(*) FROM at_risk_log
        GROUP BY log_id)
    UNION ALL
    SELECT 'legacy_demographics', 'primary', ARRAY(SELECT count(*) FROM legacy_demographics
        GROUP BY demographic_id)
    UNION ALL
    SELECT 'legacy_facts', 'primary', ARRAY(SELECT count(*) FROM legacy_facts
        GROUP BY student_id)
    UNION ALL
    SELECT 'dim_demographics', 'natural', ARRAY(SELECT count(*) FROM dim_demographics
        GROUP BY [lower(trim(x, ' ')) FOR x IN [gender, race_ethnicity, parental_education]])
    UNION ALL
    SELECT 'dim_interventions', 'natural', ARRAY(SELECT count(*) FROM dim_interventions
        GROUP BY [lower(trim(x, ' ')) FOR x IN [lunch_type, test_preparation_course]])
    UNION ALL
    SELECT 'legacy_demographics', 'natural', ARRAY(SELECT count(*) FROM legacy_demographics
        GROUP BY [lower(trim(x, ' ')) FOR x IN [gender, race_ethnicity, parental_education]])
)
SELECT table_name, key_kind, coalesce(list_sum(sizes), 0)::BIGINT AS row_count,
    len([n FOR n IN sizes IF n > 1]) AS duplicate_keys, row_count - len(sizes) AS surplus_rows,
    duplicate_keys = 0 AS passed
FROM keys
