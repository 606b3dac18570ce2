-- Load the dirty history as one batch, setting aside what gold refuses; each record's fate.
WITH judged AS (
    SELECT record_id, batch_id, CASE
        WHEN math_score IS NULL THEN ['dropped', 'math_score']
        WHEN reading_score IS NULL THEN ['dropped', 'reading_score']
        WHEN writing_score IS NULL THEN ['dropped', 'writing_score']
        WHEN gender IS NULL THEN ['null_category', 'gender']
        WHEN race_ethnicity IS NULL THEN ['null_category', 'race_ethnicity']
        WHEN parental_education IS NULL THEN ['null_category', 'parental_education']
        WHEN lunch_type IS NULL THEN ['null_category', 'lunch_type']
        WHEN test_preparation_course IS NULL THEN ['null_category', 'test_preparation_course']
        WHEN length(trim(gender, ' ')) > 50
            THEN ['text_too_long', 'gender']
        WHEN length(trim(race_ethnicity, ' ')) > 50
            THEN ['text_too_long', 'race_ethnicity']
        WHEN length(trim(parental_education, ' ')) > 100
            THEN ['text_too_long', 'parental_education']
        WHEN length(trim(lunch_type, ' ')) > 50
            THEN ['text_too_long', 'lunch_type']
        WHEN length(trim(test_preparation_course, ' ')) > 50
            THEN ['text_too_long', 'test_preparation_course']
        WHEN trunc(math_score) NOT BETWEEN -2147483648 AND 2147483647
            THEN ['score_overflow', 'math_score']
        WHEN trunc(reading_score) NOT BETWEEN -2147483648 AND 2147483647
            THEN ['score_overflow', 'reading_score']
        WHEN trunc(writing_score) NOT BETWEEN -2147483648 AND 2147483647
            THEN ['score_overflow', 'writing_score']
        ELSE ['loaded'] END AS verdict
    FROM exam_results
)
SELECT record_id, batch_id, verdict[1] AS disposition, verdict[2] AS column_name FROM judged
