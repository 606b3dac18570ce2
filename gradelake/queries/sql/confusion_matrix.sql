-- The stored predictions counted against the actual outcomes.
SELECT actual, predicted, count(batch_id) AS row_count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN silver_scores ON predicted_risk = predicted
    AND coalesce(math_score < 50 OR reading_score < 50, false)::INTEGER = actual
GROUP BY ALL
