WITH ids AS (
    SELECT id, load_date, count(*) AS copies, count(DISTINCT archive_events) AS versions,
           min(load_date) OVER (PARTITION BY id) AS first_load
    FROM archive_events
    GROUP BY id, load_date
)
SELECT load_date, sum(copies)::BIGINT AS row_count, count(*) AS distinct_ids,
       min(copies) AS min_copies, max(copies) AS max_copies,
       count(*) FILTER (versions > 1) AS conflicting_ids,
       count(*) FILTER (first_load < load_date) AS ids_seen_earlier
FROM ids
GROUP BY load_date
