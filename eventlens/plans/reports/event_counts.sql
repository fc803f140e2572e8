SELECT event_type, count(*) AS count FROM event_lake GROUP BY event_type
