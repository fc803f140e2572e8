SELECT log_partition || ':' || log_offset AS document_id,
    log_partition, log_offset, user_id, event_type, product_id, time_text, stored_price AS price
FROM {{judged_messages}}
WHERE reason IS NULL
