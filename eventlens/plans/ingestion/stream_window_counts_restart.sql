WITH events AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) AS window_start,
        window_start + INTERVAL 10 SECONDS AS window_end,
        2 * epoch_us(appended_at) <= (SELECT epoch_us(min(appended_at)) + epoch_us(max(appended_at)) FROM event_log)
            AS before_stop
    FROM {{enriched_log}}
)
SELECT window_start, window_end, event_type, category, count(*) AS event_count
FROM events
WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM events)
    AND (before_stop OR coalesce(
        window_end > (SELECT max(event_time) - INTERVAL 1 MINUTE FROM events WHERE before_stop), true
    ))
GROUP BY ALL
