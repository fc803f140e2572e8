WITH owned AS (
    SELECT *,
        min(tick_at) FILTER (p95_delay_ms <= 1200) OVER (PARTITION BY run_id ORDER BY tick_at DESC) AS recovered_at
    FROM {{run_ticks}}
), recoveries AS (
    SELECT run_id, epoch(recovered_at - min(tick_at)) AS duration
    FROM owned WHERE p95_delay_ms > 1200 GROUP BY run_id, recovered_at
), runs AS (
    SELECT service, scenario, scaler, avg(p95_delay_ms) AS p95, avg(consumer_lag) AS backlog,
        avg(out_rate) AS throughput, coalesce(sum(replicas), 0) / 2 AS cost,
        (SELECT avg(duration) FROM recoveries r WHERE r.run_id = owned.run_id) AS recovery
    FROM owned
    GROUP BY run_id, service, scenario, scaler
)
SELECT service, scenario, scaler, count(*) AS run_count, avg(p95) AS avg_p95_delay_ms, avg(backlog) AS avg_lag,
    avg(throughput) AS avg_throughput, avg(cost) AS replica_minutes, avg(recovery) AS recovery_seconds
FROM runs
GROUP BY ALL
