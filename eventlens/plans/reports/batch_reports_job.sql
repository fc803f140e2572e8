SELECT 'event_counts' AS report, event_type AS group_name, NULL::TIMESTAMPTZ AS window_start,
    NULL::TIMESTAMPTZ AS window_end, count(*) AS event_count, NULL::DOUBLE AS total_revenue
FROM event_lake GROUP BY event_type
UNION ALL
SELECT 'category_counts', category, NULL, NULL, count(*), NULL FROM event_lake GROUP BY category
UNION ALL
SELECT 'revenue', category, NULL, NULL, NULL, sum(price) FROM event_lake WHERE event_type = 'purchase' GROUP BY category
UNION ALL
SELECT 'time_analysis', NULL, time_bucket(INTERVAL 10 MINUTES, event_time) AS window_start,
    window_start + INTERVAL 10 MINUTES, count(*), NULL
FROM event_lake WHERE event_time IS NOT NULL GROUP BY window_start
