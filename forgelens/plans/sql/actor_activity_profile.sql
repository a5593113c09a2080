WITH rows_with_day AS (
    SELECT *, created_at::DATE AS day,
           sum(commit_amount) OVER actor_day AS day_commits,
           sum(if(type = 'PushEvent', commit_amount, 0)) OVER actor_day AS day_pushed
    FROM archive_events
    WINDOW actor_day AS (PARTITION BY actor_id, created_at::DATE)
), activity AS (
    SELECT actor_id,
           min(created_at) AS first_seen,
           max(created_at) AS last_seen,
           count(*) AS event_count,
           count(DISTINCT day) AS active_days,
           sum(if(type = 'PushEvent', commit_amount, 0))::BIGINT AS pushed_commits,
           count(*) FILTER (type = 'CreateEvent' AND ref_type = 'repository') AS repos_created,
           count(DISTINCT day) FILTER (day_pushed > 1) AS multi_commit_days,
           count(DISTINCT day) FILTER (day_commits = 0) AS zero_commit_days
    FROM rows_with_day
    GROUP BY actor_id
), memberships AS (
    SELECT actor_id, repo_id, count(*) AS pushes, count(*) OVER (PARTITION BY repo_id) AS members
    FROM archive_events
    WHERE type = 'PushEvent'
    GROUP BY actor_id, repo_id
), repos AS (
    SELECT actor_id, count(*) FILTER (members > 10) AS large_repos,
           first(repo_id ORDER BY pushes DESC, repo_id) AS main_repo_id
    FROM memberships
    GROUP BY actor_id
)
SELECT activity.*, coalesce(large_repos, 0) AS large_repos, main_repo_id
FROM activity LEFT JOIN repos USING (actor_id)
