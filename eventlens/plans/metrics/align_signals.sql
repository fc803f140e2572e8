WITH ticks AS (
    SELECT service, min(sampled_at) AS first_at,
        unnest(generate_series(time_bucket(INTERVAL 30 SECONDS, first_at), max(sampled_at), INTERVAL 30 SECONDS))
            AS tick_at
    FROM metric_samples
    GROUP BY service
), gauges AS (
    SELECT *, grid_at AS tick_at,
        metric_name = 'consumergroup_lag'
            AND label_map['consumergroup'] = 'store-writers' AND label_map['topic'] = 'shop-events' AS is_lag
    FROM {{grid_samples}}
)
SELECT service, tick_at, coalesce(sum(sample_value) FILTER (is_lag), 0) AS consumer_lag,
    count(*) FILTER (is_lag) AS lag_series, epoch(tick_at - min(sampled_at) FILTER (is_lag)) AS lag_age_seconds,
    coalesce(nullif(try_cast(trunc(max(sample_value) FILTER (metric_name = 'deployment_replicas')) AS INT), 0), 1)
        AS replicas
FROM ticks LEFT JOIN gauges USING (service, tick_at)
WHERE tick_at >= first_at
GROUP BY service, tick_at
