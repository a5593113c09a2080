SELECT load_date, type, count(*) AS event_count,
       count(*) FILTER (actor_id = 0) AS no_actor,
       count(*) FILTER (repo_id = 0) AS no_repo,
       count(*) FILTER (push_id = 0) AS no_push_id,
       count(*) FILTER (ref_type = '') AS no_ref_type,
       count(*) FILTER (commit_amount = 0) AS no_commits,
       avg((actor_id = 0 OR repo_id = 0)::INTEGER) AS unattributed_share
FROM archive_events
GROUP BY ALL
