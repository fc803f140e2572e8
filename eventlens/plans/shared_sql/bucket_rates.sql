-- The rates of each service's delay buckets, added over its pods.
SELECT service, label_map['le'] AS le, tick_at, sum(rate ORDER BY pod) AS rate
FROM {{counter_rates}}
WHERE metric_name = 'processing_delay_ms_bucket'
GROUP BY ALL
