WITH days AS (
    SELECT created_at::DATE AS events_date, actor_id, sum(commit_amount)::BIGINT AS daily_commits
    FROM archive_events
    WHERE type = 'PushEvent'
    GROUP BY ALL
)
SELECT events_date,
       (row_number() OVER (PARTITION BY events_date ORDER BY daily_commits DESC, actor_id))::INTEGER
           AS place,
       actor_id, daily_commits,
       daily_commits / sum(daily_commits) OVER (PARTITION BY events_date) AS day_share
FROM days
WHERE daily_commits > 0
QUALIFY place <= 10
