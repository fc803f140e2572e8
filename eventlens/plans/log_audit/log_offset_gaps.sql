SELECT log_partition, lag(log_offset) OVER offsets + 1 AS first_missing, log_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count,
    lag(appended_at) OVER offsets AS before_at, appended_at AS after_at
FROM event_log
WINDOW offsets AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY missing_count > 0
