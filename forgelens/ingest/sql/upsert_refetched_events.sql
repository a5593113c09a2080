WITH winners AS (
    SELECT id, created_at, type, actor_id, repo_id, ref_type, push_id, commit_amount, load_date
    FROM checked_refetched_lines
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY (load_date, file_hour, line_no) DESC) = 1
)
SELECT *, strftime(created_at, '%Y%m')::INTEGER AS event_month
FROM (FROM archive_events ANTI JOIN winners USING (id) UNION ALL FROM winners)
