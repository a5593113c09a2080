SELECT * FROM archive_events WHERE type = 'CreateEvent' AND ref_type = 'repository'
