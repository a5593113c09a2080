WITH latest AS (
    SELECT id, load_date, try_cast(line AS JSON) AS doc
    FROM checked_refetched_lines JOIN refetched_lines USING (file_name, line_no)
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id, load_date ORDER BY (file_hour, line_no) DESC) = 1
), fresh AS (
    SELECT id, load_date,
           CASE WHEN json_type(doc, '$.payload.action') = 'VARCHAR'
                THEN doc ->> '$.payload.action' END AS action,
           [try_cast(regexp_extract(json_extract(doc, path)::VARCHAR, '^\d+$') AS BIGINT)
            FOR path IN ['$.org.id', '$.payload.size']] AS numbers
    FROM latest
)
SELECT archive_events.*, strftime(created_at, '%Y%m')::INTEGER AS event_month,
       action, numbers[1] AS org_id, numbers[2] AS push_size
FROM archive_events LEFT JOIN fresh USING (id, load_date)
