SELECT (3 - bit_count(grouping(event_date, category, event_type)))::INT AS depth, event_date, category, event_type,
    count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    coalesce(sum(price::DOUBLE) FILTER (event_type = 'purchase'), 0) AS revenue
FROM (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_date FROM event_lake)
GROUP BY ROLLUP (event_date, category, event_type)
HAVING event_count > 0
