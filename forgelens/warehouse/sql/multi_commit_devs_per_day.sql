SELECT count(*) AS dev_number, events_date
FROM (
    SELECT created_at::DATE AS events_date, actor_id
    FROM archive_events
    WHERE type = 'PushEvent'
    GROUP BY ALL
    HAVING sum(commit_amount) > 1
)
GROUP BY events_date
