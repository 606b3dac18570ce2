-- The facts that have a demographic member, with its stored texts.
SELECT student_id, demographic_id, gender, race_ethnicity, parental_education,
    math_score, reading_score, writing_score, predicted_risk
FROM fact_scores JOIN dim_demographics USING (demographic_id)
