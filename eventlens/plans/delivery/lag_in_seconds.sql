SELECT DISTINCT consumer_group, topic, partition_id, polled_at, end_offset - committed_offset AS lag_messages,
    if(lag_messages <= 0, 0, epoch(polled_at - (
        SELECT min(e.polled_at) FROM partition_offsets e
        WHERE e.consumer_group = p.consumer_group AND e.topic = p.topic AND e.partition_id = p.partition_id
            AND e.end_offset > p.committed_offset
    ))) AS lag_seconds
FROM partition_offsets p
WHERE committed_offset >= 0
