-- Every delivery of a message that has a time, with its delay.
SELECT log_partition, log_offset, pod, received_at, floor(epoch_us(received_at) / 1000)::BIGINT - created_ms AS delay_ms
FROM deliveries JOIN {{log_events}} USING (log_partition, log_offset)
WHERE created_ms IS NOT NULL
