WITH months AS (
    SELECT date_trunc('month', created_at) AS month, repo_id,
           count(DISTINCT actor_id) AS member_count, sum(commit_amount)::BIGINT AS pushed_commits
    FROM archive_events
    WHERE type = 'PushEvent'
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY month ORDER BY member_count DESC, pushed_commits DESC, repo_id) AS place
    FROM months
)
SELECT strftime(this.month, '%Y%m')::INTEGER AS event_month, this.place, this.repo_id,
       this.member_count, this.pushed_commits, earlier.place AS previous_place
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.repo_id = this.repo_id AND earlier.month = this.month - INTERVAL 1 MONTH
WHERE this.place <= 20
