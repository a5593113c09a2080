WITH measured AS (
    SELECT 'repos_created' AS measure, count(*) AS threshold
    FROM archive_events WHERE type = 'CreateEvent' AND ref_type = 'repository' GROUP BY actor_id
    UNION ALL
    SELECT 'daily_commits', sum(commit_amount)::BIGINT
    FROM archive_events WHERE type = 'PushEvent' GROUP BY actor_id, created_at::DATE
    UNION ALL
    SELECT 'repo_members', count(DISTINCT actor_id)
    FROM archive_events WHERE type = 'PushEvent' GROUP BY repo_id
)
SELECT measure, cut.threshold,
       count(*) FILTER (measured.threshold = cut.threshold) AS groups_at,
       count(*) FILTER (measured.threshold > cut.threshold) AS groups_above,
       groups_above / count(*) AS share_above
FROM (SELECT DISTINCT * FROM measured) AS cut JOIN measured USING (measure)
GROUP BY measure, cut.threshold
