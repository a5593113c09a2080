SELECT load_date AS archive_date, count(DISTINCT file_name) AS file_count, count(*) AS line_count,
       count(*) FILTER (reason IS NULL) AS event_count, count(reason) AS bad_count,
       bad_count = 0 AS would_load
FROM checked_archive_lines
GROUP BY load_date
