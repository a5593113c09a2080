SELECT id, written AS written_time, created_at FROM checked_fetched_events
