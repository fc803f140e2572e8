SELECT log_partition, received_at AS resumed_at, log_offset AS resumed_offset,
    lag(pod) OVER receipts AS from_pod, pod AS to_pod,
    epoch(received_at - lag(received_at) OVER receipts) AS pause_seconds,
    greatest(lag(log_offset) OVER receipts - log_offset + 1, 0) AS rewound_offsets
FROM deliveries
WINDOW receipts AS (PARTITION BY log_partition ORDER BY received_at, log_offset, pod)
QUALIFY from_pod <> to_pod
