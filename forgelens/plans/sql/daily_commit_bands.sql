WITH days AS (
    SELECT created_at::DATE AS events_date, actor_id, sum(commit_amount) AS commits,
           sum(if(type = 'PushEvent', commit_amount, 0)) AS pushed
    FROM archive_events
    GROUP BY ALL
)
SELECT events_date,
       count(*) AS active_devs,
       count(*) FILTER (commits = 0) AS zero_commit_devs,
       count(*) FILTER (pushed = 1) AS one_commit_devs,
       count(*) FILTER (pushed > 1) AS multi_commit_devs,
       active_devs - zero_commit_devs - one_commit_devs - multi_commit_devs AS other_devs,
       zero_commit_devs / active_devs AS zero_commit_share
FROM days
GROUP BY events_date
