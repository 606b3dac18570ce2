-- Everything that the newest run loaded, with its members and lineage.
SELECT student_id, gender, race_ethnicity, parental_education, lunch_type, test_preparation_course,
    math_score, reading_score, writing_score, predicted_risk,
    batch_id, load_date, source_file, model_version
FROM fact_scores
LEFT JOIN dim_demographics USING (demographic_id)
LEFT JOIN dim_interventions USING (intervention_id)
WHERE batch_id = (SELECT first(batch_id ORDER BY load_date DESC, batch_id DESC) FROM fact_scores)
