WITH settings AS (
    SELECT 15 AS max_replicas, up_confirm, unnest([0, 60, 120]) AS cooldown_seconds
    FROM (SELECT unnest([1, 2, 3]) AS up_confirm)
)
SELECT service, up_confirm, cooldown_seconds,
    count(*) FILTER (action = 'up') AS scale_ups, count(*) FILTER (action = 'down') AS scale_downs
FROM {{advised_ticks}}
GROUP BY ALL
