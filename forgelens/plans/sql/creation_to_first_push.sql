WITH creations AS (
    SELECT DISTINCT ON (repo_id) repo_id, created_at AS repo_created_at, actor_id AS creator_id
    FROM archive_events
    WHERE type = 'CreateEvent' AND ref_type = 'repository' AND repo_id <> 0
    ORDER BY created_at, actor_id
)
SELECT creations.*, push.created_at AS first_push_at, push.actor_id AS first_pusher_id,
       date_diff('second', repo_created_at, push.created_at) AS wait_seconds
FROM creations
LEFT JOIN (FROM archive_events WHERE type = 'PushEvent') AS push
    ON push.repo_id = creations.repo_id AND push.created_at >= repo_created_at
QUALIFY row_number() OVER (
    PARTITION BY creations.repo_id ORDER BY push.created_at, push.actor_id) = 1
