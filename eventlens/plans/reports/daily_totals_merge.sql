SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date, product_id, count(*) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price::DOUBLE) FILTER (event_type = 'purchase'), 0) AS revenue
FROM (
    SELECT event_time, product_id, event_type, price FROM event_lake
    UNION ALL
    SELECT event_time, product_id, event_type, price FROM {{log_events}}
)
GROUP BY ALL
