WITH documents AS (
    SELECT file_name, line_no,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS doc
    FROM archive_lines
), parents AS (
    SELECT file_name, line_no,
           if(json_type(doc, '$.type') = 'VARCHAR', doc ->> '$.type', '') AS event_type,
           unnest(['', 'actor.', 'repo.', 'payload.']) AS prefix,
           unnest(json_extract(doc, ['$', '$.actor', '$.repo', '$.payload'])) AS parent
    FROM documents
    WHERE doc IS NOT NULL
), entries AS (
    SELECT *, unnest(json_keys(parent)) AS name, unnest(json_type(parent, '$.*')) AS kind
    FROM parents
    WHERE json_type(parent) = 'OBJECT'
)
SELECT event_type, prefix || name AS key_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(DISTINCT (file_name, line_no)) AS line_count,
       min(file_name[:10])::DATE AS first_day,
       max(file_name[:10])::DATE AS last_day
FROM entries
GROUP BY ALL
