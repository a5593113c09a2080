SELECT created_at::DATE AS events_date, actor_id, sum(commit_amount)::BIGINT AS daily_commits
FROM archive_events
GROUP BY ALL
