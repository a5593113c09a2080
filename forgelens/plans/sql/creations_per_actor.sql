SELECT actor_id, count(*) AS repo_created_count
FROM archive_events
WHERE type = 'CreateEvent' AND ref_type = 'repository'
GROUP BY ALL
