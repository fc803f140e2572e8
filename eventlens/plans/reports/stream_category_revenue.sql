SELECT time_bucket(INTERVAL 10 MINUTES, event_time) AS window_start, category, count(*) AS purchases,
    sum(price::DOUBLE) AS total_revenue
FROM {{enriched_log}}
WHERE event_type = 'purchase' AND event_time IS NOT NULL
GROUP BY ALL
