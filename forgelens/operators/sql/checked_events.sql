-- The nested events in `source` with their archive day, flat columns and reason for being bad.
WITH flat AS (
    SELECT archive_date AS load_date, id, source.created_at AS written,
           CASE WHEN regexp_full_match(
                    written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN try_cast(written[:19] AS TIMESTAMP)
                     - coalesce(try_cast(ltrim(regexp_extract(written, '[+-]\d\d:\d\d$'), '+')
                                         || ':00' AS INTERVAL), INTERVAL 0 SECOND)
           END AS created_at,
           coalesce(type, '') AS type,
           coalesce(actor.id, 0) AS actor_id,
           coalesce(repo.id, 0) AS repo_id,
           coalesce(payload.ref_type, '') AS ref_type,
           coalesce(payload.push_id, 0) AS push_id,
           coalesce(len(payload.commits), 0)::INTEGER AS commit_amount
    FROM source
)
SELECT *,
       CASE
           WHEN id IS NULL OR written IS NULL THEN 'missing_field'
           WHEN created_at IS NULL THEN 'bad_time'
           WHEN least(actor_id, repo_id, push_id) < 0 OR commit_amount > 65535 THEN 'out_of_range'
       END AS reason
FROM flat
