SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT AS revenue_rank,
    product_id, purchases, revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share
FROM (
    SELECT category, product_id, count(*) AS purchases, sum(price::DOUBLE) AS revenue
    FROM event_lake
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
QUALIFY revenue_rank <= 10
