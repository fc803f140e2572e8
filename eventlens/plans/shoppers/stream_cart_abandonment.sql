SELECT user_id, product_id, event_time AS carted_at, max(price) AS price
FROM event_lake c
WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND product_id IS NOT NULL
    AND event_time < (SELECT max(event_time) - INTERVAL 31 MINUTES FROM event_lake)
    AND NOT EXISTS (
        SELECT 1 FROM event_lake p
        WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
            AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTES
    )
GROUP BY ALL
