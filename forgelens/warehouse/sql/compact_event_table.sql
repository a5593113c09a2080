SELECT *, (year(created_at) * 100 + month(created_at))::INTEGER AS event_month FROM archive_events
