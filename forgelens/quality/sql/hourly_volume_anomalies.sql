WITH stamped AS (
    SELECT id, date_trunc('hour', created_at) AS hour_start FROM archive_events
), calendar AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM stamped
), hours AS (
    SELECT hour_start, count(id) AS event_count,
           median(count(id)) OVER (PARTITION BY isodow(hour_start), hour(hour_start)) AS usual_count
    FROM calendar LEFT JOIN stamped USING (hour_start)
    GROUP BY hour_start
)
SELECT *, if(event_count < usual_count, 'low', 'high') AS direction
FROM hours
WHERE usual_count > 0 AND event_count NOT BETWEEN 0.5 * usual_count AND 1.5 * usual_count
