WITH earlier AS (
    SELECT DISTINCT ON (load_date, id) *
    FROM checked_archive_lines
    WHERE reason IS NULL AND load_date IN (SELECT load_date FROM checked_refetched_lines)
    ORDER BY file_hour DESC, line_no DESC
), later AS (
    SELECT DISTINCT ON (load_date, id) *
    FROM checked_refetched_lines
    WHERE reason IS NULL AND load_date IN (SELECT load_date FROM checked_archive_lines)
    ORDER BY file_hour DESC, line_no DESC
)
SELECT load_date AS archive_date, id,
       CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       concat_ws(',',
           if(earlier.actor_id <> later.actor_id, 'actor_id', NULL),
           if(earlier.commit_amount <> later.commit_amount, 'commit_amount', NULL),
           if(earlier.created_at <> later.created_at, 'created_at', NULL),
           if(earlier.push_id <> later.push_id, 'push_id', NULL),
           if(earlier.ref_type <> later.ref_type, 'ref_type', NULL),
           if(earlier.repo_id <> later.repo_id, 'repo_id', NULL),
           if(earlier.type <> later.type, 'type', NULL)) AS changed_columns,
       coalesce(later.commit_amount, 0) - coalesce(earlier.commit_amount, 0) AS commit_delta
FROM earlier FULL JOIN later USING (load_date, id)
WHERE change_kind <> 'changed' OR changed_columns <> ''
