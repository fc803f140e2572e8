WITH events AS (
    SELECT event_type, time_bucket(INTERVAL 10 SECONDS, event_time) + INTERVAL 10 SECONDS AS window_end,
        max(event_time) OVER (ORDER BY appended_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS high_mark
    FROM {{log_events}}
    WHERE event_time IS NOT NULL
)
SELECT lateness_seconds, count(window_end) AS timed_events,
    count(*) FILTER (window_end <= high_mark - to_seconds(lateness_seconds)) AS late_events,
    count(*) FILTER (window_end <= high_mark - to_seconds(lateness_seconds) AND event_type = 'purchase')
        AS late_purchases
FROM (VALUES (10), (60), (300), (3600)) allowed(lateness_seconds) LEFT JOIN events ON true
GROUP BY lateness_seconds
