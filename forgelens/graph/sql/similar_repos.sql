WITH links AS (
    SELECT repo_id, actor_id, count(*) OVER (PARTITION BY repo_id) AS audience
    FROM archive_events
    WHERE actor_id <> 0 AND repo_id <> 0
    GROUP BY repo_id, actor_id
    QUALIFY audience >= 5
)
SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared_actors,
       count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM links AS a JOIN links AS b ON a.actor_id = b.actor_id AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.audience, b.audience
HAVING jaccard >= 0.5
