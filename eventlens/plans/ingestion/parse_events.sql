SELECT log_partition, log_offset, user_id, event_type, product_id, event_time,
    CASE WHEN price_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN price_text::DOUBLE END AS price
FROM {{log_events}}
