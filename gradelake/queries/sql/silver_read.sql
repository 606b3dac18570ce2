-- Read the latest run back from a silver zone that holds all runs.
SELECT gender, race_ethnicity, parental_education, lunch_type, test_preparation_course,
    math_score, reading_score, writing_score, predicted_risk, received_at::DATE AS dt, batch_id
FROM silver_scores JOIN deliveries USING (batch_id)
QUALIFY rank() OVER (ORDER BY received_at DESC, batch_id DESC) = 1
