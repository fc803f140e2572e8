SELECT pod, counter_name, time_bucket(INTERVAL 5 SECONDS, counted_at) + INTERVAL 5 SECONDS AS step_end,
    count(*) AS increase,
    (sum(increase) OVER (PARTITION BY pod, counter_name ORDER BY step_end))::BIGINT AS running_total
FROM (
    SELECT pod, if(error_text IS NULL, 'sent', 'failed') AS counter_name, attempted_at AS counted_at FROM send_attempts
    UNION ALL
    SELECT pod, 'processed', received_at FROM {{delays}}
)
GROUP BY pod, counter_name, step_end
