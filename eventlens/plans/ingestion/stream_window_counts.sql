WITH events AS (SELECT * FROM {{enriched_log}})
SELECT time_bucket(INTERVAL 10 SECONDS, event_time) AS window_start, window_start + INTERVAL 10 SECONDS AS window_end,
    event_type, category, count(*) AS event_count
FROM events
WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM events)
GROUP BY ALL
