SELECT log_partition, log_offset, appended_at, deadline
FROM (SELECT *, appended_at + INTERVAL 1200 MILLISECONDS AS deadline FROM event_log) m
WHERE deadline < (SELECT max(appended_at) - INTERVAL 1 MINUTE FROM event_log)
    AND deadline < (SELECT max(received_at) - INTERVAL 1 MINUTE FROM deliveries)
    AND NOT EXISTS (
        SELECT 1 FROM deliveries d
        WHERE d.log_partition = m.log_partition AND d.log_offset = m.log_offset
            AND d.received_at BETWEEN m.appended_at AND m.deadline
    )
