WITH polls AS (
    SELECT *, end_offset > committed_offset AS behind,
        max(polled_at) OVER (PARTITION BY consumer_group, topic, partition_id) AS last_poll,
        row_number() OVER (PARTITION BY consumer_group, topic, partition_id ORDER BY polled_at) - row_number() OVER (
            PARTITION BY consumer_group, topic, partition_id, committed_offset, behind ORDER BY polled_at
        ) AS island
    FROM (SELECT DISTINCT * FROM partition_offsets WHERE committed_offset >= 0)
)
SELECT consumer_group, topic, partition_id, min(polled_at) AS stalled_from, max(polled_at) AS stalled_to,
    count(*) AS poll_count, committed_offset, max(end_offset) - committed_offset AS peak_lag,
    bool_or(polled_at = last_poll) AS ongoing
FROM polls
WHERE behind
GROUP BY consumer_group, topic, partition_id, committed_offset, island
HAVING stalled_to >= stalled_from + INTERVAL 30 SECONDS
