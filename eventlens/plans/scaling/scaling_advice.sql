WITH settings AS (SELECT 6 AS max_replicas, 2 AS up_confirm, 60 AS cooldown_seconds)
SELECT service, tick_at, consumer_lag, p95_delay_ms, in_rate, out_rate, replicas, risk_score, action, desired_replicas
FROM {{advised_ticks}}
