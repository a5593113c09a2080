WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY id, created_at, type, actor_id, repo_id, ref_type, push_id, commit_amount
    ) AS copy
    FROM archive_events
), figures AS (
    SELECT 'devs_own_more_than_one_repo' AS view_name, 'all' AS period, actor_id,
           count(*) AS stored_value, count(*) FILTER (copy = 1) AS clean_value
    FROM numbered WHERE type = 'CreateEvent' AND ref_type = 'repository' GROUP BY ALL
    UNION ALL
    SELECT 'devs_more_than_one_commit_daily', strftime(created_at, '%Y-%m-%d'), actor_id,
           sum(commit_amount)::BIGINT, (sum(commit_amount) FILTER (copy = 1))::BIGINT
    FROM numbered WHERE type = 'PushEvent' GROUP BY ALL
)
SELECT *, clean_value > 1 AS still_listed
FROM figures
WHERE stored_value > 1 AND stored_value <> clean_value
