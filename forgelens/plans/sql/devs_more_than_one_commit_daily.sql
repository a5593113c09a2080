SELECT created_at::DATE AS events_date, actor_id, sum(commit_amount)::BIGINT AS daily_commits
FROM archive_events
WHERE type = 'PushEvent'
GROUP BY ALL
HAVING sum(commit_amount) > 1
ORDER BY actor_id, daily_commits, events_date
