WITH created AS (
    SELECT repo_id, min(created_at) AS first_created_at, count(DISTINCT id) AS creation_events,
           count(DISTINCT actor_id) AS creators
    FROM archive_events
    WHERE type = 'CreateEvent' AND ref_type = 'repository' AND repo_id <> 0
    GROUP BY repo_id
)
SELECT created.*, count(*) FILTER (created_at < first_created_at) AS earlier_events
FROM created JOIN archive_events USING (repo_id)
GROUP BY ALL
HAVING creation_events > 1 OR earlier_events > 0
