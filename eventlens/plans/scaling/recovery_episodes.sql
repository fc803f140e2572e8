SELECT service, min(tick_at) AS breached_at, recovered_at, epoch(recovered_at - breached_at) AS recovery_seconds,
    count(*) AS breach_ticks, max(p95_delay_ms) AS peak_p95_ms
FROM (
    SELECT *,
        min(tick_at) FILTER (p95_delay_ms <= 1200) OVER (PARTITION BY service ORDER BY tick_at DESC) AS recovered_at
    FROM (SELECT DISTINCT * FROM scaler_ticks WHERE NOT isnan(p95_delay_ms))
)
WHERE p95_delay_ms > 1200
GROUP BY service, recovered_at
