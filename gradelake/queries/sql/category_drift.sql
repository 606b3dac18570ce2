-- How far each silver batch's mix of categories lies from the history, to signal retraining.
WITH batches AS (
    SELECT batch_id, column_name, category_value,
        count(*) / sum(count(*)) OVER (PARTITION BY batch_id, column_name) AS share
    FROM silver_scores UNPIVOT INCLUDE NULLS (category_value FOR column_name IN (
        gender, race_ethnicity, parental_education, lunch_type, test_preparation_course))
    GROUP BY batch_id, column_name, category_value
), history AS (
    SELECT column_name, category_value, count(*) / (SELECT count(*) FROM exam_results) AS share
    FROM exam_results UNPIVOT INCLUDE NULLS (category_value FOR column_name IN (
        gender, race_ethnicity, parental_education, lunch_type, test_preparation_course))
    GROUP BY column_name, category_value
), sides AS (
    SELECT batch_id, column_name, category_value, share AS now, 0 AS earlier FROM batches
    UNION ALL
    SELECT batch_id, column_name, category_value, 0, share
    FROM history JOIN (SELECT DISTINCT batch_id, column_name FROM batches) USING (column_name)
), shares AS (
    SELECT batch_id, column_name, sum(now) AS now, sum(earlier) AS earlier
    FROM sides GROUP BY batch_id, column_name, category_value
)
SELECT batch_id, column_name, sum(abs(now - earlier)) / 2 AS distance,
    sum(if(earlier = 0, now, 0)) AS unseen_share
FROM shares
GROUP BY ALL
