-- The history's records that have all three scores.
SELECT * FROM exam_results
WHERE math_score IS NOT NULL AND reading_score IS NOT NULL AND writing_score IS NOT NULL
