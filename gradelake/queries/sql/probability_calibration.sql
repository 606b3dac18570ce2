-- Each earlier model's probabilities, by tenths, beside the at-risk rates that followed.
SELECT model_id,
    least(floor(least(greatest(model_score, 0), 1) * 10), 9)::INTEGER * 10 AS band_percent,
    count(*) AS students,
    count(*) FILTER (math_score < 50 OR reading_score < 50) AS at_risk,
    avg(model_score) AS mean_probability,
    at_risk / students AS at_risk_rate,
    mean_probability - at_risk_rate AS overstatement
FROM silver_scores JOIN deliveries USING (batch_id)
WHERE model_score IS NOT NULL AND model_id IS NOT NULL
GROUP BY model_id, band_percent
