SELECT * FROM archive_events WHERE type = 'PushEvent'
