WITH accepted AS (
    SELECT id, created_at, type, actor_id, repo_id, ref_type, push_id, commit_amount, load_date
    FROM checked_fetched_events
    QUALIFY count(reason) OVER (PARTITION BY load_date) = 0
)
SELECT *, strftime(created_at, '%Y%m')::INTEGER AS event_month
FROM (FROM archive_events UNION ALL FROM accepted)
