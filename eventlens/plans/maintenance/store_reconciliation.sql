WITH lake AS (
    SELECT user_id, event_type, product_id, event_time, price::DOUBLE AS price FROM event_lake
), stored AS (
    SELECT user_id, event_type, product_id, {{iso_time}} AS event_time, price FROM event_documents
), findings AS (
    SELECT event_time, 'matched' AS finding, NULL::DOUBLE AS price
    FROM (SELECT * EXCLUDE price FROM lake INTERSECT ALL SELECT * EXCLUDE price FROM stored)
    UNION ALL
    SELECT event_time, 'lake_only', NULL
    FROM (SELECT * EXCLUDE price FROM lake EXCEPT ALL SELECT * EXCLUDE price FROM stored)
    UNION ALL
    SELECT event_time, 'documents_only', NULL
    FROM (SELECT * EXCLUDE price FROM stored EXCEPT ALL SELECT * EXCLUDE price FROM lake)
    UNION ALL
    SELECT event_time, 'lake_sale', price FROM lake WHERE event_type = 'purchase'
    UNION ALL
    SELECT event_time, 'document_sale', price FROM stored WHERE event_type = 'purchase'
)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
    count(*) FILTER (finding = 'matched') AS matched,
    count(*) FILTER (finding = 'lake_only') AS lake_only,
    count(*) FILTER (finding = 'documents_only') AS documents_only,
    coalesce(sum(price) FILTER (finding = 'lake_sale'), 0) AS lake_revenue,
    coalesce(sum(price) FILTER (finding = 'document_sale'), 0) AS document_revenue
FROM findings
GROUP BY event_date
