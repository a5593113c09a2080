WITH days AS (
    SELECT actor_id, created_at::DATE AS day, sum(commit_amount) AS commits
    FROM archive_events
    WHERE type = 'PushEvent'
    GROUP BY ALL
    HAVING commits > 0
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY actor_id ORDER BY day))::INTEGER AS run
    FROM days
), streaks AS (
    SELECT actor_id, min(day) AS first_day, count(*) AS length, sum(commits) AS commits,
           min(day) - lag(max(day)) OVER (PARTITION BY actor_id ORDER BY run) - 1 AS pause
    FROM runs
    GROUP BY actor_id, run
)
SELECT actor_id,
       count(*) AS streak_count,
       max(length)::INTEGER AS longest_days,
       first(first_day ORDER BY length DESC, first_day) AS longest_start,
       first(commits ORDER BY length DESC, first_day)::BIGINT AS longest_commits,
       coalesce(max(pause), 0)::INTEGER AS longest_pause
FROM streaks
GROUP BY actor_id
