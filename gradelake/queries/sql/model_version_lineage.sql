-- The version of the model that scored each silver batch.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(metadata_json) AND regexp_matches(metadata_json, '^\s*\{')
        THEN metadata_json END AS document
    FROM model_files
), models AS (
    SELECT model_id, if(document IS NULL, 'hash', 'metadata') AS origin,
        if(document IS NULL, sha256(model_bytes)[1:12], document ->> 'model_version') AS found
    FROM documents
)
SELECT batch_id, coalesce(found, 'unknown') AS model_version,
    if(found IS NULL, 'none', origin) AS version_source, count(*) AS row_count,
    count(*) FILTER (predicted_risk = 1) AS flagged
FROM silver_scores LEFT JOIN deliveries USING (batch_id) LEFT JOIN models USING (model_id)
GROUP BY ALL
