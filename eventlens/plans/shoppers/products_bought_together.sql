WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT user_id, (event_time AT TIME ZONE 'UTC')::DATE AS bought_on, product_id
        FROM event_lake
        WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT (user_id, bought_on)) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.user_id = b.user_id AND a.bought_on = b.bought_on AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING together >= 2
