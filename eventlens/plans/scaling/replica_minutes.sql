SELECT service, (tick_at AT TIME ZONE 'UTC')::DATE AS tick_date, count(*) AS tick_count,
    count(replicas) AS sampled_ticks, coalesce(sum(replicas), 0) / 2 AS replica_minutes, max(replicas) AS peak_replicas,
    30 * coalesce(sum(out_rate) FILTER (replicas IS NOT NULL AND NOT isnan(out_rate)), 0) / nullif(replica_minutes, 0)
        AS events_per_replica_minute
FROM (SELECT DISTINCT * FROM scaler_ticks)
GROUP BY service, tick_date
