-- Every message once per catalog row of its product.
SELECT * FROM {{log_events}} LEFT JOIN product_catalog USING (product_id)
