SELECT log_partition, time_bucket(INTERVAL 5 SECONDS, appended_at) + to_seconds(ahead) AS window_end,
    count(*) AS message_count, count(*) / 60 AS messages_per_second,
    sum(coalesce(octet_length(payload), 0)) / 60 AS bytes_per_second
FROM (SELECT *, unnest(generate_series(5, 60, 5)) AS ahead FROM event_log)
GROUP BY log_partition, window_end
