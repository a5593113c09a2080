WITH marked AS (
    SELECT *, type = 'PushEvent' AS is_push,
           count(*) FILTER (type = 'CreateEvent' AND ref_type = 'repository')
               OVER (PARTITION BY actor_id) > 1 AS by_creator
    FROM archive_events
)
SELECT repo_id, count(DISTINCT actor_id) AS count_distinct_actors,
       count(*) FILTER (by_creator) AS creator_events,
       count(DISTINCT actor_id) FILTER (by_creator) AS creator_count,
       sum(if(by_creator, commit_amount, 0))::BIGINT AS creator_commits
FROM marked
WHERE is_push
GROUP BY repo_id
HAVING count(DISTINCT actor_id) > 10
