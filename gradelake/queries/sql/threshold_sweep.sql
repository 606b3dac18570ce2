-- Students caught against false alarms at every cut-off of the stored probability.
WITH trials AS (
    SELECT unnest(range(101))::INTEGER AS threshold_percent, model_score,
        coalesce(math_score < 50 OR reading_score < 50, false) AS at_risk
    FROM silver_scores
), judged AS (
    SELECT *, model_score > threshold_percent::DOUBLE / 100 AS flagged FROM trials
)
SELECT threshold_percent, count(*) FILTER (flagged AND at_risk) AS tp,
    count(*) FILTER (flagged AND NOT at_risk) AS fp,
    count(*) FILTER (NOT flagged AND at_risk) AS fn,
    count(*) FILTER (NOT flagged AND NOT at_risk) AS tn,
    tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    fp / greatest(fp + tn, 1) AS false_alarm_rate
FROM (SELECT unnest(range(101))::INTEGER AS threshold_percent)
LEFT JOIN judged USING (threshold_percent)
GROUP BY threshold_percent
