WITH instants AS (
    SELECT pod, attempted_at, count(error_text) AS failures FROM send_attempts GROUP BY ALL
)
SELECT pod, min(attempted_at) AS failed_at, recovered_at, epoch(recovered_at - failed_at) AS outage_seconds,
    sum(failures)::BIGINT AS failed_sends
FROM (
    SELECT *, min(attempted_at) FILTER (failures = 0) OVER (PARTITION BY pod ORDER BY attempted_at DESC) AS recovered_at
    FROM instants
)
WHERE failures > 0
GROUP BY pod, recovered_at
