-- Every message with the reason why it cannot be stored, if any, and the price that the store would keep.
SELECT *,
    CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN created_ms IS NULL THEN 'bad_timestamp'
        WHEN price_type IN ('OBJECT', 'ARRAY') OR (price_type = 'VARCHAR' AND price_text <> '' AND NOT quoted_number)
            THEN 'bad_price'
        WHEN list_has_any(json_type(body, ['user_id', 'event_type', 'product_id']), ['OBJECT', 'ARRAY'])
            THEN 'bad_field'
    END AS reason,
    CASE price_text WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE try_cast(price_text AS DOUBLE) END AS stored_price
FROM {{log_events}}
