-- The policy applied tick by tick, for each row of the enclosing query's `settings`.
WITH RECURSIVE ticks AS MATERIALIZED (
    SELECT *, pressure - 0.2::DOUBLE * replicas / max_replicas AS risk_score,
        CASE WHEN isnan(risk_score) THEN 0 WHEN risk_score > 1 THEN 1 WHEN risk_score < 0.35 THEN -1 ELSE 0 END AS side
    FROM {{trended_ticks}}, settings
), walk(service, up_confirm, cooldown_seconds, position, cooling, streak, desired_replicas, acted_at) AS (
    SELECT DISTINCT service, up_confirm, cooldown_seconds, 0::BIGINT, false, 0, 0, NULL::TIMESTAMPTZ FROM ticks
    UNION ALL
    SELECT service, up_confirm, cooldown_seconds, position, resting, if(wanted = replicas, extended, 0), wanted,
        if(wanted = replicas, acted_at, tick_at)
    FROM (
        SELECT t.*, w.acted_at,
            coalesce(t.tick_at < w.acted_at + to_seconds(t.cooldown_seconds), false) AS resting,
            CASE WHEN resting THEN 0 WHEN sign(w.streak) = t.side THEN w.streak + t.side ELSE t.side END AS extended,
            CASE
                WHEN extended >= t.up_confirm THEN least(t.max_replicas, t.replicas + 1)
                WHEN extended <= -3 THEN greatest(1, t.replicas - 1)
                ELSE t.replicas
            END AS wanted
        FROM walk w
        JOIN ticks t ON t.service = w.service AND t.position = w.position + 1
            AND t.up_confirm = w.up_confirm AND t.cooldown_seconds = w.cooldown_seconds
    )
)
SELECT *,
    CASE
        WHEN cooling THEN 'cooldown'
        WHEN desired_replicas > replicas THEN 'up'
        WHEN desired_replicas < replicas THEN 'down'
        ELSE 'hold'
    END AS action
FROM ticks JOIN walk USING (service, up_confirm, cooldown_seconds, position)
