SELECT service, pod, metric_name, label_text, grid_at, sampled_at, sample_value
FROM {{grid_samples}}
WHERE grid_at <= (SELECT max(sampled_at) FROM metric_samples)
