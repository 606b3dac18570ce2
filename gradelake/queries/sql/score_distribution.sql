-- How each subject's scores spread over ten-point bands, and how many were flagged.
WITH papers AS (
    SELECT subject, least(score // 10 * 10, 90) AS band_start, score, predicted_risk
    FROM fact_scores UNPIVOT (score FOR subject IN (
        math_score AS math, reading_score AS reading, writing_score AS writing))
    WHERE score BETWEEN 0 AND 100
), bands AS (
    SELECT subject, unnest(range(0, 100, 10))::INTEGER AS band_start
    FROM (VALUES ('math'), ('reading'), ('writing')) t(subject)
)
SELECT subject, band_start, count(score) AS students,
    count(*) FILTER (predicted_risk = 1) AS predicted_at_risk,
    sum(count(score)) OVER (PARTITION BY subject ORDER BY band_start)
        / nullif(sum(count(score)) OVER (PARTITION BY subject), 0) AS cumulative_share
FROM bands LEFT JOIN papers USING (subject, band_start)
GROUP BY subject, band_start
