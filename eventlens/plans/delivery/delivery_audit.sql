WITH received AS (
    SELECT log_partition, log_offset, count(*) AS receipts FROM deliveries GROUP BY ALL
), messages AS (
    SELECT log_partition, log_offset, appended_at, receipts,
        max(log_offset) FILTER (receipts > 0) OVER (PARTITION BY log_partition) AS reached
    FROM event_log FULL JOIN received USING (log_partition, log_offset)
)
SELECT log_partition, count(appended_at) AS logged, count(appended_at) FILTER (receipts > 0) AS delivered,
    count(*) FILTER (receipts IS NULL AND log_offset < reached) AS skipped, logged - delivered - skipped AS pending,
    coalesce(sum(receipts - 1), 0)::BIGINT AS repeat_deliveries, count(*) - logged AS unlogged
FROM messages
GROUP BY log_partition
