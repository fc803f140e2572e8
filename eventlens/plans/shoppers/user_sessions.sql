WITH marked AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTES
            AS after_break
    FROM event_lake
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
    count(DISTINCT product_id) AS product_count, count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price::DOUBLE) FILTER (event_type = 'purchase'), 0) AS revenue
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM marked)
GROUP BY user_id, visit
