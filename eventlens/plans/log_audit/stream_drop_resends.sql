SELECT log_partition, log_offset, appended_at
FROM event_log
WINDOW copies AS (PARTITION BY payload ORDER BY appended_at, log_partition, log_offset)
QUALIFY payload IS NULL OR coalesce(appended_at > lag(appended_at) OVER copies + INTERVAL 60 SECONDS, true)
