SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, product_id, user_id, event_type, event_time, price, category
FROM event_lake
