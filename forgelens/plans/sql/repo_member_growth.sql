WITH members AS (
    SELECT repo_id, min(created_at)::DATE AS events_date,
           row_number() OVER (PARTITION BY repo_id ORDER BY min(created_at)) AS number
    FROM archive_events
    WHERE type = 'PushEvent'
    GROUP BY repo_id, actor_id
    QUALIFY count(*) OVER (PARTITION BY repo_id) > 10
)
SELECT repo_id, events_date, count(*) AS new_members, max(number) AS total_members,
       bool_or(number = 11) AS passed_ten
FROM members
GROUP BY ALL
