WITH messages AS (
    SELECT body FROM {{log_objects}}
    UNION ALL
    SELECT element FROM {{file_elements}}
    UNION ALL
    SELECT CASE WHEN json_valid(request_body) THEN request_body END FROM pushed_requests
    WHERE strlen(request_body) <= 102400 AND json_valid(request_body) AND regexp_matches(request_body, '^\s*[\[{]')
), events AS (
    SELECT body ->> 'event_type' AS event_type, body ->> 'product_id' AS product_id,
        CASE WHEN json_type(body, 'price') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> 'price' AS INT) END AS price
    FROM messages
)
SELECT category, count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases,
    sum(price::DOUBLE) FILTER (event_type = 'purchase') AS total_revenue
FROM events LEFT JOIN product_catalog USING (product_id)
GROUP BY category
