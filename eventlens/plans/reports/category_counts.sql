SELECT category, count(*) AS count FROM event_lake GROUP BY category
