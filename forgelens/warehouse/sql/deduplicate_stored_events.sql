SELECT *, strftime(created_at, '%Y%m')::INTEGER AS event_month
FROM archive_events
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY load_date, (created_at, type, actor_id, repo_id, ref_type, push_id, commit_amount) DESC
) = 1
