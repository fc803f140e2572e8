-- The largest finite value per series and instant, with the step from the series' previous one.
SELECT *,
    lag(sampled_at) OVER series AS before_at,
    sample_value < lag(sample_value) OVER series AS dropped,
    CASE WHEN dropped THEN sample_value ELSE sample_value - lag(sample_value) OVER series END AS increment
FROM (
    SELECT service, pod, metric_name, label_text, sampled_at,
        any_value(label_map) AS label_map, max(sample_value) AS sample_value
    FROM {{labelled_samples}}
    WHERE isfinite(sample_value)
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY service, pod, metric_name, label_text ORDER BY sampled_at)
