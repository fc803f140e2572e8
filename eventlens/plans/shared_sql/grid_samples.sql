-- Each series' latest sample of the last five minutes, every five seconds, unless it is NaN.
WITH points AS (
    SELECT service, pod, metric_name, label_text, sampled_at,
        any_value(label_map) AS label_map, max(sample_value) AS sample_value
    FROM {{labelled_samples}}
    WHERE sample_value IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT service, pod, metric_name, label_text,
        unnest(generate_series(
            time_bucket(INTERVAL 5 SECONDS, min(sampled_at)), max(sampled_at) + INTERVAL 5 MINUTES, INTERVAL 5 SECONDS
        )) AS grid_at
    FROM points
    GROUP BY service, pod, metric_name, label_text
)
SELECT p.*, g.grid_at
FROM grid g
ASOF JOIN points p
    ON g.service = p.service AND g.pod = p.pod AND g.metric_name = p.metric_name AND g.label_text = p.label_text
    AND g.grid_at >= p.sampled_at
WHERE g.grid_at <= p.sampled_at + INTERVAL 5 MINUTES AND NOT isnan(p.sample_value)
