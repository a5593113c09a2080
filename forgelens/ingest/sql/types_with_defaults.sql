SELECT id, type, ref_type FROM checked_fetched_events
