SELECT product_id, user_id, event_type, event_time, price, category FROM {{enriched_log}}
