WITH fresh AS (
    SELECT id, created_at, type, actor_id, repo_id, ref_type, push_id, commit_amount, load_date
    FROM checked_refetched_lines
    WHERE reason IS NULL
), in_both AS (
    FROM fresh INTERSECT ALL FROM archive_events
), days AS (
    SELECT load_date, count(reason) AS bad_lines, count(*) - count(reason) AS source_rows,
           (SELECT count(*) FROM archive_events WHERE load_date = lines.load_date) AS stored_rows,
           (SELECT count(*) FROM in_both WHERE load_date = lines.load_date) AS matched_rows
    FROM checked_refetched_lines AS lines
    GROUP BY load_date
)
SELECT *, source_rows - matched_rows AS missing_rows, stored_rows - matched_rows AS surplus_rows,
       bad_lines + missing_rows + surplus_rows = 0 AS in_sync
FROM days
