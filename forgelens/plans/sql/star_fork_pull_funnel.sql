WITH stars AS (
    SELECT repo_id, actor_id, min(created_at) AS starred_at
    FROM archive_events
    WHERE type = 'WatchEvent' AND actor_id <> 0 AND repo_id <> 0
    GROUP BY ALL
), forks AS (
    SELECT repo_id, actor_id, min(created_at) AS forked_at
    FROM stars JOIN archive_events USING (repo_id, actor_id)
    WHERE type = 'ForkEvent' AND created_at >= starred_at
    GROUP BY ALL
), pulls AS (
    SELECT repo_id, actor_id, min(created_at) AS pulled_at
    FROM forks JOIN archive_events USING (repo_id, actor_id)
    WHERE type = 'PullRequestEvent' AND created_at >= forked_at
    GROUP BY ALL
)
SELECT repo_id, count(*) AS starred, count(forked_at) AS forked, count(pulled_at) AS pulled
FROM stars LEFT JOIN forks USING (repo_id, actor_id) LEFT JOIN pulls USING (repo_id, actor_id)
GROUP BY ALL
