-- The lines in `source` with their archive day and hour, flat columns and reason for being bad.
WITH documents AS (
    SELECT file_name, line_no,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS doc
    FROM source
), extracted AS (
    SELECT *,
           doc ->> '$.id' AS id,
           doc ->> '$.created_at' AS written,
           [coalesce(nullif(json_extract(doc, path)::VARCHAR, 'null'), '0')
            FOR path IN ['$.actor.id', '$.repo.id', '$.payload.push_id']] AS numbers,
           coalesce(json_array_length(doc, '$.payload.commits'), 0)::INTEGER AS commit_amount
    FROM documents
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                    written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(written[:19] AS TIMESTAMP)
                     - coalesce(try_cast(ltrim(regexp_extract(written, '[+-]\d\d:\d\d$'), '+')
                                         || ':00' AS INTERVAL), INTERVAL 0 SECOND)
           END AS created_at
    FROM extracted
)
SELECT file_name, line_no,
       file_name[:10]::DATE AS load_date,
       regexp_extract(file_name, '-(\d+)\.', 1)::INTEGER AS file_hour,
       id, created_at,
       coalesce(doc ->> '$.type', '') AS type,
       try_cast(numbers[1] AS BIGINT) AS actor_id,
       try_cast(numbers[2] AS BIGINT) AS repo_id,
       coalesce(doc ->> '$.payload.ref_type', '') AS ref_type,
       try_cast(numbers[3] AS BIGINT) AS push_id,
       commit_amount,
       CASE
           WHEN doc IS NULL THEN 'malformed'
           WHEN list_bool_or([json_type(doc, path) NOT IN ('NULL', 'VARCHAR')
                              FOR path IN ['$.id', '$.created_at', '$.type', '$.payload.ref_type']])
                OR list_bool_or([json_type(doc, path) NOT IN ('NULL', 'OBJECT')
                                 FOR path IN ['$.actor', '$.repo', '$.payload']])
                OR json_type(doc, '$.payload.commits') NOT IN ('NULL', 'ARRAY')
                OR list_bool_or([NOT regexp_full_match(n, '-?\d+') FOR n IN numbers])
               THEN 'wrong_type'
           WHEN id IS NULL OR written IS NULL THEN 'missing_field'
           WHEN created_at IS NULL THEN 'bad_time'
           WHEN commit_amount > 65535
                OR list_bool_or([coalesce(try_cast(n AS BIGINT), -1) < 0 FOR n IN numbers])
               THEN 'out_of_range'
       END AS reason
FROM timed
