WITH positions AS (
    SELECT log_partition, max(log_offset) AS passed
    FROM event_log
    WHERE 2 * epoch_us(appended_at) <= (SELECT epoch_us(min(appended_at)) + epoch_us(max(appended_at)) FROM event_log)
    GROUP BY log_partition
)
SELECT log_partition, log_offset, appended_at, try(decode(payload)) AS payload_text
FROM event_log LEFT JOIN positions USING (log_partition)
WHERE passed IS NULL OR log_offset > passed
