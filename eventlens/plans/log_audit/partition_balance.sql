SELECT window_start, sum(messages)::BIGINT AS message_count, count(*) AS active_partitions,
    first(log_partition ORDER BY messages DESC, log_partition) AS busiest_partition,
    max(messages) / message_count AS busiest_share, message_count / max(messages) AS useful_consumers
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTES, appended_at) AS window_start, log_partition, count(*) AS messages
    FROM event_log
    GROUP BY ALL
)
GROUP BY window_start
