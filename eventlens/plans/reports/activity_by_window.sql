SELECT time_bucket(INTERVAL 10 MINUTES, event_time) AS window_start, window_start + INTERVAL 10 MINUTES AS window_end,
    count(*) AS count
FROM event_lake
WHERE event_time IS NOT NULL
GROUP BY window_start
