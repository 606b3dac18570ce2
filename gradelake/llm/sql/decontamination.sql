WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), ngrams AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i + 1 : i + 10], ' ')
                   FOR i IN range(greatest(len(words) - 9, 1))]) AS ngram
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM texts WHERE doc_id IS NOT NULL
), following AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered
), windows AS (
    SELECT doc_id, start, array_to_string(words[1 : size], ' ') AS ngram
    FROM following JOIN (SELECT DISTINCT size FROM ngrams) ON size <= len(words)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place
    FROM windows JOIN ngrams USING (ngram)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
