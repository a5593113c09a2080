WITH calendar AS (
    SELECT unnest(generate_series(
               min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS events_date
    FROM archive_events
), windows AS (
    SELECT events_date, unnest([1, 7, 28]) AS window_days FROM calendar
), actors AS (
    SELECT events_date, window_days, actor_id, sum(commit_amount) AS commits
    FROM windows LEFT JOIN archive_events
        ON created_at::DATE > events_date - window_days AND created_at::DATE <= events_date
    GROUP BY ALL
)
SELECT events_date, window_days, count(actor_id) AS active_devs,
       count(*) FILTER (commits = 0) AS zero_commit_devs
FROM actors
GROUP BY ALL
