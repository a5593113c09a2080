SELECT strftime(created_at, '%Y%m')::INTEGER AS event_month, count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT load_date) AS load_days, sum(commit_amount)::BIGINT AS commit_total
FROM archive_events
GROUP BY ALL
