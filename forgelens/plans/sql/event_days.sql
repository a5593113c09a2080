SELECT id, created_at, load_date, created_at::DATE AS events_date FROM archive_events
