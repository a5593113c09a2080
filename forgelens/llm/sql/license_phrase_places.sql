WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, place, [word, lead(word) OVER onward, lead(word, 2) OVER onward] AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
          FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), places AS (
    SELECT doc_id, place,
           CASE WHEN run[1:2] = ['cc', 'by'] THEN 'cc-by'
                WHEN run = ['general', 'public', 'license'] THEN 'gpl'
                WHEN run = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
