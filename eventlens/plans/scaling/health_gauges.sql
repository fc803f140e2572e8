WITH settings AS (SELECT 15 AS max_replicas, 2 AS up_confirm, 60 AS cooldown_seconds)
SELECT service,
    unnest(['consumer_lag', 'p95_delay_ms', 'in_rate', 'out_rate', 'risk_score', 'desired_replicas']) AS gauge_name,
    tick_at,
    unnest([consumer_lag, p95_delay_ms, in_rate, out_rate, risk_score, desired_replicas]) AS gauge_value
FROM (SELECT * FROM {{advised_ticks}} QUALIFY tick_at = max(tick_at) OVER (PARTITION BY service))
