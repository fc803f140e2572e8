WITH settled AS (
    SELECT product_id, min(category) AS current_category
    FROM product_catalog GROUP BY product_id HAVING count(DISTINCT category) = 1
)
SELECT category AS old_category, coalesce(current_category, category) AS new_category,
    old_category IS DISTINCT FROM new_category AS changed, count(*) AS event_count,
    coalesce(sum(price::DOUBLE) FILTER (event_type = 'purchase'), 0) AS revenue
FROM event_lake LEFT JOIN settled USING (product_id)
GROUP BY ALL
