-- Stage all silver rows, replace them with the current batch, and read the table by name.
SELECT * FROM staging_scores
