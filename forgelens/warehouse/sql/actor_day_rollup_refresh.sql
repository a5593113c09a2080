SELECT created_at::DATE AS events_date, actor_id, count(*) AS event_count,
       sum(commit_amount)::BIGINT AS daily_commits,
       sum(if(type = 'PushEvent', commit_amount, 0))::BIGINT AS pushed_commits,
       count(*) FILTER (type = 'CreateEvent' AND ref_type = 'repository') AS repos_created
FROM archive_events
GROUP BY ALL
