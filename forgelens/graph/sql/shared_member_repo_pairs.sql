WITH links AS (
    SELECT repo_id, actor_id, count(*) OVER (PARTITION BY repo_id) AS members
    FROM archive_events
    WHERE type = 'PushEvent' AND actor_id <> 0 AND repo_id <> 0
    GROUP BY repo_id, actor_id
    QUALIFY members > 10
)
SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared_members,
       a.members AS members_a, b.members AS members_b,
       count(*) / (a.members + b.members - count(*)) AS jaccard
FROM links AS a JOIN links AS b ON a.actor_id = b.actor_id AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.members, b.members
HAVING count(*) >= 5
