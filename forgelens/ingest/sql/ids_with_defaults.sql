SELECT id, actor_id, repo_id, push_id FROM checked_fetched_events
