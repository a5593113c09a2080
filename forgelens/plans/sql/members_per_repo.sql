SELECT repo_id, count(DISTINCT actor_id) AS count_distinct_actors
FROM archive_events
WHERE type = 'PushEvent'
GROUP BY ALL
