SELECT id, commit_amount FROM checked_fetched_events
