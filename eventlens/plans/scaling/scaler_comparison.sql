WITH measures AS (
    SELECT scenario, scaler, unnest(['p95_delay_ms', 'throughput', 'replica_minutes']) AS measure_name,
        unnest([avg(p95_delay_ms), avg(out_rate), coalesce(sum(replicas), 0) / 2]) AS measured
    FROM {{run_ticks}}
    WHERE scaler IN ('baseline', 'proposed')
    GROUP BY run_id, scenario, scaler
)
SELECT scenario, measure_name,
    count(measured) FILTER (scaler = 'baseline') AS baseline_runs,
    count(measured) FILTER (scaler = 'proposed') AS proposed_runs,
    avg(measured) FILTER (scaler = 'baseline') AS baseline_mean,
    avg(measured) FILTER (scaler = 'proposed') AS proposed_mean,
    proposed_mean - baseline_mean AS difference,
    sqrt(
        var_samp(measured) FILTER (scaler = 'baseline') / baseline_runs
        + var_samp(measured) FILTER (scaler = 'proposed') / proposed_runs
    ) AS standard_error
FROM measures
GROUP BY scenario, measure_name
