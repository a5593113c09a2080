WITH fresh AS (
    SELECT id, created_at, type, actor_id, repo_id, ref_type, push_id, commit_amount, load_date
    FROM checked_refetched_lines
    QUALIFY count(reason) OVER (PARTITION BY load_date) = 0
), sides AS (
    SELECT 'old' AS side, * FROM archive_events
    UNION ALL
    SELECT 'new', * FROM archive_events WHERE load_date NOT IN (SELECT load_date FROM fresh)
    UNION ALL
    SELECT 'new', * FROM fresh
), listed AS (
    SELECT side, 'devs_own_more_than_one_repo' AS view_name, 'all' AS period,
           actor_id AS entity_id, count(*) AS figure
    FROM sides WHERE type = 'CreateEvent' AND ref_type = 'repository' GROUP BY ALL HAVING figure > 1
    UNION ALL
    SELECT side, 'devs_more_than_one_commit_daily', strftime(created_at, '%Y-%m-%d'), actor_id,
           sum(commit_amount)::BIGINT AS figure
    FROM sides WHERE type = 'PushEvent' GROUP BY ALL HAVING figure > 1
    UNION ALL
    SELECT side, 'devs_less_than_one_commit_daily', strftime(created_at, '%Y-%m-%d'), actor_id,
           sum(commit_amount)::BIGINT AS figure
    FROM sides GROUP BY ALL HAVING figure < 1
    UNION ALL
    SELECT side, 'repo_more_than_ten_members', 'all', repo_id, count(DISTINCT actor_id) AS figure
    FROM sides WHERE type = 'PushEvent' GROUP BY ALL HAVING figure > 10
)
SELECT view_name, period, entity_id,
       max(figure) FILTER (side = 'old') AS old_value,
       max(figure) FILTER (side = 'new') AS new_value,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind
FROM listed
GROUP BY view_name, period, entity_id
HAVING old_value IS DISTINCT FROM new_value
