-- The students whose actual math or reading score is failing.
SELECT student_id, math_score, reading_score FROM fact_scores
WHERE math_score < 50 OR reading_score < 50
