SELECT category, sum(price) AS total_revenue
FROM event_documents LEFT JOIN product_catalog USING (product_id)
WHERE event_type = 'purchase'
GROUP BY category
