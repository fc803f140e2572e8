SELECT service, pod, metric_name, label_text, tick_at, increase, rate
FROM {{counter_rates}}
WHERE ends_with(metric_name, '_total')
