-- The demographics that the loadable staged rows name, once each, trimmed.
WITH spellings AS (
    SELECT trim(gender, ' ') AS g, trim(race_ethnicity, ' ') AS r, trim(parental_education, ' ') AS e
    FROM staging_scores
    WHERE NOT (gender IS NULL OR race_ethnicity IS NULL OR parental_education IS NULL
         OR lunch_type IS NULL OR test_preparation_course IS NULL
         OR length(trim(gender, ' ')) > 50 OR length(trim(race_ethnicity, ' ')) > 50
         OR length(trim(parental_education, ' ')) > 100 OR length(trim(lunch_type, ' ')) > 50
         OR length(trim(test_preparation_course, ' ')) > 50
         OR greatest(math_score, reading_score, writing_score, 0) >= 2147483648
         OR least(math_score, reading_score, writing_score, 0) <= -2147483649)
)
SELECT g AS gender, r AS race_ethnicity, e AS parental_education FROM spellings
QUALIFY row_number() OVER (PARTITION BY lower(g), lower(r), lower(e) ORDER BY g, r, e) = 1
