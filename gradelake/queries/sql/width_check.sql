-- The widths of every waiting file's header and records, and whether it is rejected.
WITH measured AS (
    SELECT batch_id, is_header,
        len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)'))::INTEGER AS fields
    FROM (SELECT batch_id, true AS is_header, ltrim(header_line, chr(65279)) AS line
          FROM deliveries WHERE header_line IS NOT NULL
          UNION ALL
          SELECT batch_id, false, line_text FROM bronze_lines WHERE trim(line_text, ' ') != '')
), headers AS (
    SELECT batch_id, fields AS header_fields FROM measured WHERE is_header
), widths AS (
    SELECT batch_id, fields, count(*) AS records FROM measured WHERE NOT is_header GROUP BY ALL
)
SELECT batch_id, header_fields, fields, coalesce(records, 0) AS records,
    header_fields IS NOT DISTINCT FROM 8 AND coalesce(fields, 8) = 8 AS passed,
    header_fields IS DISTINCT FROM 8
        OR batch_id IN (SELECT batch_id FROM widths WHERE fields > 8) AS rejected
FROM headers FULL JOIN widths USING (batch_id)
