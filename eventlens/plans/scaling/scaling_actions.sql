WITH settings AS (SELECT 6 AS max_replicas, 2 AS up_confirm, 60 AS cooldown_seconds)
SELECT service, tick_at, action, replicas, desired_replicas, risk_score
FROM {{advised_ticks}}
WHERE desired_replicas <> replicas
