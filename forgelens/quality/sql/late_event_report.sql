SELECT load_date, (load_date - created_at::DATE)::INTEGER AS days_late, count(*) AS event_count,
       count(DISTINCT actor_id) AS actor_count, sum(commit_amount)::BIGINT AS commit_total,
       count(*) / sum(count(*)) OVER (PARTITION BY load_date) AS load_share
FROM archive_events
GROUP BY load_date, days_late
