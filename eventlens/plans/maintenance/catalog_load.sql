SELECT product_id, count(*) AS entry_count, count(DISTINCT category) AS category_count,
    CASE WHEN category_count = 1 THEN min(category) END AS category,
    CASE
        WHEN product_id IS NULL THEN 'no_id'
        WHEN category_count > 1 THEN 'conflict'
        WHEN entry_count > 1 THEN 'repeated'
        WHEN category_count = 0 THEN 'no_category'
        ELSE 'ok'
    END AS status
FROM product_catalog
GROUP BY product_id
