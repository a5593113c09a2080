SELECT id, created_at, type, actor_id, repo_id, ref_type, push_id, commit_amount,
       load_date AS archive_date
FROM checked_fetched_events
WHERE reason IS NULL
