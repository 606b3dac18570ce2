-- Whether every dimension id in the present and the old facts has a member.
WITH ids(table_name, column_name, id, known) AS (
    SELECT 'fact_scores', 'demographic_id', f.demographic_id, d.demographic_id IS NOT NULL
    FROM fact_scores f LEFT JOIN dim_demographics d USING (demographic_id)
    UNION ALL
    SELECT 'fact_scores', 'intervention_id', f.intervention_id, d.intervention_id IS NOT NULL
    FROM fact_scores f LEFT JOIN dim_interventions d USING (intervention_id)
    UNION ALL
    SELECT 'legacy_facts', 'demographic_id', f.demographic_id, d.demographic_id IS NOT NULL
    FROM legacy_facts f LEFT JOIN legacy_demographics d USING (demographic_id)
    UNION ALL
    SELECT 'legacy_facts', 'intervention_id', f.intervention_id, d.intervention_id IS NOT NULL
    FROM legacy_facts f LEFT JOIN dim_interventions d USING (intervention_id)
), keys(table_name, column_name) AS (
    VALUES ('fact_scores', 'demographic_id'), ('fact_scores', 'intervention_id'),
        ('legacy_facts', 'demographic_id'), ('legacy_facts', 'intervention_id')
)
SELECT table_name, column_name, count(known) AS row_count, count(known) - count(id) AS null_ids,
    count(id) FILTER (NOT known) AS violations,
    count(DISTINCT id) FILTER (NOT known) AS missing_members, violations = 0 AS passed
FROM keys LEFT JOIN ids USING (table_name, column_name)
GROUP BY table_name, column_name
