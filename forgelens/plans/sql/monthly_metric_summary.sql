WITH dated AS (
    SELECT *, strftime(created_at, '%Y%m')::INTEGER AS event_month, created_at::DATE AS day
    FROM archive_events
), measured AS (
    SELECT *,
           count(*) FILTER (type = 'CreateEvent' AND ref_type = 'repository')
               OVER (PARTITION BY event_month, actor_id) AS repos,
           sum(if(type = 'PushEvent', commit_amount, 0))
               OVER (PARTITION BY day, actor_id) AS pushed,
           sum(commit_amount) OVER (PARTITION BY day, actor_id) AS commits,
           count(DISTINCT actor_id) FILTER (type = 'PushEvent')
               OVER (PARTITION BY event_month, repo_id) AS members
    FROM dated
)
SELECT event_month,
       count(DISTINCT actor_id) AS active_devs,
       count(DISTINCT actor_id) FILTER (repos > 1) AS multi_repo_devs,
       count(DISTINCT (day, actor_id)) FILTER (pushed > 1) AS multi_commit_dev_days,
       count(DISTINCT (day, actor_id)) FILTER (commits = 0) AS zero_commit_dev_days,
       count(DISTINCT repo_id) FILTER (members > 10) AS large_repos
FROM measured
GROUP BY event_month
