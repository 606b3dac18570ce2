-- The scores on each preparation course beside those of similar students not on it.
WITH facts AS (
    SELECT demographic_id, lower(trim(lunch_type, ' ')) AS lunch,
        lower(trim(test_preparation_course, ' ')) AS course,
        (math_score::HUGEINT + reading_score + writing_score) / 3 AS overall
    FROM fact_scores f
    JOIN dim_demographics USING (demographic_id)
    JOIN dim_interventions USING (intervention_id)
    WHERE overall IS NOT NULL
), compared AS (
    SELECT *, (SELECT avg(p.overall) FROM facts p WHERE p.demographic_id = f.demographic_id
        AND p.lunch = f.lunch AND p.course <> f.course) AS peers
    FROM facts f
)
SELECT course AS test_preparation_course, count(*) AS students, avg(overall) AS mean_overall,
    count(peers) AS compared_students, avg(overall) FILTER (peers IS NOT NULL) AS compared_mean,
    avg(peers) AS peer_mean
FROM compared
GROUP BY course
