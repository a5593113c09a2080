WITH committers AS (
    SELECT repo_id, actor_id, sum(commit_amount) AS commits
    FROM archive_events
    WHERE type = 'PushEvent'
    GROUP BY ALL
    HAVING commits > 0
), ranked AS (
    SELECT *, row_number() OVER from_top AS place, sum(commits) OVER from_top AS so_far,
           sum(commits) OVER (PARTITION BY repo_id) AS total
    FROM committers
    WINDOW from_top AS (PARTITION BY repo_id ORDER BY commits DESC, actor_id)
)
SELECT repo_id, count(*) AS committer_count, sum(commits)::BIGINT AS pushed_commits,
       arg_min(actor_id, place) AS top_actor_id, max(commits) / sum(commits) AS top_share,
       min(place) FILTER (2 * so_far > total) AS bus_factor
FROM ranked
GROUP BY repo_id
