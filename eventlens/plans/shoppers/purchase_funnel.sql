WITH events AS (
    SELECT * FROM event_lake WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), viewed AS (
    SELECT user_id, product_id, min(event_time) AS viewed_at FROM events WHERE event_type = 'view_product' GROUP BY ALL
), carted AS (
    SELECT user_id, product_id, min(event_time) AS carted_at
    FROM events JOIN viewed USING (user_id, product_id)
    WHERE event_type = 'add_to_cart' AND event_time >= viewed_at
    GROUP BY ALL
), bought AS (
    SELECT user_id, product_id, min(event_time) AS bought_at
    FROM events JOIN carted USING (user_id, product_id)
    WHERE event_type = 'purchase' AND event_time >= carted_at
    GROUP BY ALL
)
SELECT product_id, count(*) AS viewers, count(carted_at) AS carters, count(bought_at) AS buyers,
    buyers / viewers AS conversion
FROM viewed LEFT JOIN carted USING (user_id, product_id) LEFT JOIN bought USING (user_id, product_id)
GROUP BY product_id
