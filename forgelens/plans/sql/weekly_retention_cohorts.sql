WITH placed AS (
    SELECT *, date_trunc('week', created_at)::DATE AS week,
           date_trunc('week', min(created_at) OVER (PARTITION BY actor_id))::DATE AS cohort_week
    FROM archive_events
), cohorts AS (
    SELECT cohort_week, count(DISTINCT actor_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_size,
       count(DISTINCT actor_id) AS active_devs,
       count(DISTINCT actor_id) FILTER (type = 'PushEvent' AND commit_amount > 0)
           AS committing_devs,
       active_devs / cohort_size AS retention
FROM placed JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
