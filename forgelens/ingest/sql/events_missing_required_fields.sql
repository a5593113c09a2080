SELECT load_date AS archive_date, id, created_at, type, actor_id, repo_id
FROM checked_fetched_events
WHERE reason = 'missing_field'
