SELECT 'archive_events' AS table_name, count(*) AS row_count FROM archive_events
UNION ALL SELECT 'archive_lines', count(*) FROM archive_lines
UNION ALL SELECT 'refetched_lines', count(*) FROM refetched_lines
UNION ALL SELECT 'fetched_events', count(*) FROM fetched_events
UNION ALL SELECT 'actor_labels', count(*) FROM actor_labels
