WITH present AS (
    SELECT DISTINCT strptime(file_name, '%Y-%m-%d-%-H.json.gz') AS hour FROM archive_lines
), absent AS (
    SELECT unnest(range(min(hour)::DATE, max(hour)::DATE + 1, INTERVAL 1 HOUR)) AS hour FROM present
    EXCEPT
    SELECT hour FROM present
), runs AS (
    SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS run FROM absent
)
SELECT min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours_missing
FROM runs
GROUP BY run
