-- Every message with its fields as text, the JSON types that matter, and the lake's time and price.
SELECT *,
    {{iso_time}} AS event_time,
    CASE WHEN price_type IN ('BIGINT', 'UBIGINT') THEN try_cast(price_text AS INT) END AS price,
    price_type = 'VARCHAR' AND regexp_full_match(price_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS quoted_number,
    CASE
        WHEN time_type IN ('BIGINT', 'UBIGINT') THEN try_cast(time_text AS BIGINT)
        ELSE floor(epoch_us(event_time) / 1000)::BIGINT
    END AS created_ms
FROM (
    SELECT *,
        body ->> 'user_id' AS user_id,
        body ->> 'event_type' AS event_type,
        body ->> 'product_id' AS product_id,
        body ->> 'timestamp' AS time_text,
        body ->> 'price' AS price_text,
        json_type(body, 'timestamp') AS time_type,
        json_type(body, 'price') AS price_type
    FROM {{log_objects}}
)
