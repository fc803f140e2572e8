SELECT product_id, count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price::DOUBLE) FILTER (event_type = 'purchase'), 0) AS revenue,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM event_lake ANTI JOIN product_catalog USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
