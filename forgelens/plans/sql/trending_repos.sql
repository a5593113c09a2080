WITH days AS (
    SELECT repo_id, created_at::DATE AS events_date, count(DISTINCT actor_id) AS star_count
    FROM archive_events
    WHERE type = 'WatchEvent'
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(earlier.star_count), 0)::BIGINT
               FROM days AS earlier
               WHERE earlier.repo_id = days.repo_id
                 AND days.events_date - earlier.events_date BETWEEN 1 AND 7) AS prior_stars
    FROM days
)
SELECT *, 7 * star_count / nullif(prior_stars, 0) AS lift
FROM compared
WHERE star_count >= 5 AND 7 * star_count >= 3 * prior_stars
