-- The dimension members that earlier loads inserted and no present fact refers to.
SELECT 'dim_demographics' AS table_name, demographic_id AS member_id,
    concat_ws(' | ', gender, race_ethnicity, parental_education) AS member_texts
FROM dim_demographics ANTI JOIN fact_scores USING (demographic_id)
UNION ALL
SELECT 'dim_interventions', intervention_id, concat_ws(' | ', lunch_type, test_preparation_course)
FROM dim_interventions ANTI JOIN fact_scores USING (intervention_id)
