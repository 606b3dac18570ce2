-- The member, if any, for every demographic spelling in the history.
WITH spellings AS (
    SELECT gender, race_ethnicity, parental_education, count(*) AS row_count
    FROM exam_results GROUP BY ALL
)
SELECT s.gender, s.race_ethnicity, s.parental_education, min(demographic_id) AS demographic_id,
    row_count
FROM spellings s LEFT JOIN dim_demographics d
    ON lower(trim(s.gender, ' ')) = lower(trim(d.gender, ' '))
    AND lower(trim(s.race_ethnicity, ' ')) = lower(trim(d.race_ethnicity, ' '))
    AND lower(trim(s.parental_education, ' ')) = lower(trim(d.parental_education, ' '))
GROUP BY ALL
