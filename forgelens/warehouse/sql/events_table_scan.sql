SELECT * EXCLUDE (load_date)
FROM archive_events
WHERE created_at::DATE BETWEEN DATE '2023-12-18' AND DATE '2024-01-14'
