SELECT repo_id,
       min(created_at) AS first_seen,
       max(created_at) AS last_seen,
       count(*) AS event_count,
       first(actor_id ORDER BY created_at, actor_id)
           FILTER (type = 'CreateEvent' AND ref_type = 'repository') AS creator_id,
       count(DISTINCT actor_id) FILTER (type = 'PushEvent') AS member_count,
       sum(if(type = 'PushEvent', commit_amount, 0))::BIGINT AS pushed_commits,
       count(DISTINCT actor_id) FILTER (type = 'WatchEvent') AS star_count,
       count(*) FILTER (type = 'CreateEvent' AND ref_type = 'branch') AS branches_created,
       count(*) FILTER (type = 'DeleteEvent' AND ref_type = 'branch') AS branches_deleted
FROM archive_events
GROUP BY repo_id
