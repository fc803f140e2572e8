SELECT '{' || concat_ws(
    ',',
    '"user_id":' || to_json(user_id),
    '"event_type":' || to_json(event_type),
    '"product_id":' || to_json(product_id),
    '"timestamp":' || to_json(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ')),
    '"price":' || price
) || '}' AS message
FROM event_lake
