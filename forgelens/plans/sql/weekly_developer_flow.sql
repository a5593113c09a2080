WITH active AS (
    SELECT DISTINCT actor_id, date_trunc('week', created_at)::DATE AS week_start FROM archive_events
), grid AS (
    SELECT actor_id, min(week_start) AS first_week,
           unnest(generate_series(first_week, max(max(week_start)) OVER (), INTERVAL 7 DAY))::DATE
               AS week
    FROM active
    GROUP BY actor_id
), states AS (
    SELECT week, week = first_week AS is_new,
           (actor_id, week) IN (FROM active) AS is_active,
           (actor_id, week - 7) IN (FROM active) AS was_active
    FROM grid
)
SELECT week AS week_start,
       count(*) FILTER (is_active) AS active_devs,
       count(*) FILTER (is_new) AS new_devs,
       count(*) FILTER (is_active AND was_active) AS retained_devs,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_devs,
       count(*) FILTER (was_active AND NOT is_active) AS lost_devs
FROM states
GROUP BY week
