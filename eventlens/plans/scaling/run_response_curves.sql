SELECT scenario, scaler, (epoch_us(tick_at) - epoch_us(started_at)) // 30000000 * 30 AS elapsed_seconds,
    count(DISTINCT run_id) AS run_count, count(*) AS tick_count,
    avg(p95_delay_ms) AS avg_p95_delay_ms, avg(consumer_lag) AS avg_lag, avg(replicas) AS avg_replicas
FROM {{run_ticks}}
GROUP BY ALL
