SELECT strftime(created_at, '%Y%m')::INTEGER AS event_month, load_date, count(*) AS row_count
FROM archive_events
GROUP BY ALL
