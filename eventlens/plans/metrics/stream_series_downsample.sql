SELECT service, pod, metric_name, label_text, time_bucket(INTERVAL 1 MINUTE, sampled_at) AS window_start,
    count(*) AS sample_count, min(sample_value) AS min_value, max(sample_value) AS max_value,
    arg_max(sample_value, sampled_at) AS closing_value
FROM {{finite_points}}
GROUP BY ALL
