SELECT repo_id, count(*) AS event_count, max(created_at)::DATE AS last_day,
       ((SELECT max(load_date) FROM archive_events) - last_day)::INTEGER AS idle_days
FROM archive_events
WHERE type = 'PushEvent'
GROUP BY repo_id
HAVING (SELECT max(load_date) FROM archive_events) - last_day >= 28
