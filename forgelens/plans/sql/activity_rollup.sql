WITH in_periods AS (
    SELECT *, unnest([strftime(created_at, '%Y-%m-%d'), strftime(created_at, '%Y-%m'), 'all'])
                  AS period
    FROM archive_events
)
SELECT period, grouping(in_periods.type) = 1 AS all_types, coalesce(in_periods.type, '') AS type,
       count(*) AS event_count, sum(commit_amount)::BIGINT AS commit_total,
       count(DISTINCT actor_id) AS actor_count, count(DISTINCT repo_id) AS repo_count
FROM in_periods
GROUP BY GROUPING SETS ((period), (period, in_periods.type))
