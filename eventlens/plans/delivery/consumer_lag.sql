SELECT consumer_group, topic, polled_at, sum(behind)::BIGINT AS total_lag, max(behind) AS max_lag,
    count(behind) AS measured_partitions, count(*) - count(behind) AS unmeasured_partitions
FROM (
    SELECT DISTINCT *, CASE WHEN committed_offset >= 0 THEN end_offset - committed_offset END AS behind
    FROM partition_offsets
)
GROUP BY ALL
