WITH dated AS (
    SELECT *, created_at::DATE AS events_date FROM archive_events
), idle_first AS (
    SELECT events_date, actor_id, true AS at_first
    FROM dated WHERE load_date <= events_date GROUP BY ALL HAVING sum(commit_amount) = 0
), idle_last AS (
    SELECT events_date, actor_id, true AS at_last
    FROM dated GROUP BY ALL HAVING sum(commit_amount) = 0
)
SELECT events_date, count(at_first) AS first_count, count(at_last) AS final_count,
       count(at_last) FILTER (at_first IS NULL) AS actors_added,
       count(at_first) FILTER (at_last IS NULL) AS actors_removed
FROM (SELECT DISTINCT events_date, actor_id FROM dated)
LEFT JOIN idle_first USING (events_date, actor_id)
LEFT JOIN idle_last USING (events_date, actor_id)
GROUP BY ALL
