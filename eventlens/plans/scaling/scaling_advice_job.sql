WITH settings AS (SELECT 15 AS max_replicas, 2 AS up_confirm, 60 AS cooldown_seconds)
SELECT service, tick_at, replicas, risk_score, action, desired_replicas FROM {{advised_ticks}}
