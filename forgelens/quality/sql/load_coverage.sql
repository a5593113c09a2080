WITH calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM archive_events
)
SELECT load_date, count(id) AS row_count, row_count > 0 AS ready
FROM calendar LEFT JOIN archive_events USING (load_date)
GROUP BY load_date
