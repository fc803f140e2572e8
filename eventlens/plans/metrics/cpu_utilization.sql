SELECT service, window_start, count(*) AS consumers, sum(cores) AS cpu_cores,
    cpu_cores / (0.1 * consumers) AS utilization, least(greatest(cpu_cores / 0.06, 1), 15) AS replicas_needed
FROM (
    SELECT service, pod, label_text, time_bucket(INTERVAL 1 MINUTE, sampled_at) AS window_start,
        sum(increment) / sum(epoch(sampled_at - before_at)) AS cores
    FROM {{finite_points}}
    WHERE metric_name = 'process_cpu_seconds_total' AND label_map['job'] = 'consumer' AND before_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY service, window_start
