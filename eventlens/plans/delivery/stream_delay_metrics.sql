SELECT pod, window_start, len(delays) AS processed, list_sum(delays)::DOUBLE AS delay_sum_ms,
    [len([d FOR d IN delays IF d <= bound]) FOR bound IN [10, 50, 100, 250, 500, 1000, 5000]] AS bucket_counts
FROM (
    SELECT pod, time_bucket(INTERVAL 1 MINUTE, received_at) AS window_start, list(delay_ms) AS delays
    FROM {{delays}}
    GROUP BY ALL
)
