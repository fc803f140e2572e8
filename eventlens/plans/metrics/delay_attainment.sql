SELECT service, time_bucket(INTERVAL 10 MINUTES, sampled_at) AS window_start,
    sum(increment) FILTER (metric_name = 'processing_delay_ms_count') AS observed,
    sum(increment) FILTER (metric_name = 'processing_delay_ms_sum') / nullif(observed, 0) AS mean_delay_ms,
    sum(increment) FILTER (metric_name = 'processing_delay_ms_bucket' AND label_map['le'] = '1000')
        / nullif(observed, 0) AS share_within_1s
FROM {{finite_points}}
GROUP BY service, window_start
HAVING observed IS NOT NULL
