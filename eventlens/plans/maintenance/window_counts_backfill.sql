SELECT time_bucket(INTERVAL 10 SECONDS, event_time) AS window_start, window_start + INTERVAL 10 SECONDS AS window_end,
    event_type, category, count(*) AS event_count
FROM event_lake
WHERE event_time IS NOT NULL
GROUP BY ALL
