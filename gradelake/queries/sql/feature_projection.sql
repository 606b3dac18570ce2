-- What the model may see of each record: the five raw categories.
SELECT record_id, gender, race_ethnicity, parental_education, lunch_type, test_preparation_course
FROM exam_results
