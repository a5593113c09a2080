SELECT id, created_at, strftime(created_at, '%Y%m')::INTEGER AS event_month FROM archive_events
