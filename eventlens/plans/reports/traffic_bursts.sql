WITH counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTES, event_time) AS window_start, count(*) AS event_count
    FROM event_lake WHERE event_time IS NOT NULL GROUP BY window_start
)
SELECT *, (sum(event_count) OVER hour_before)::BIGINT AS previous_hour,
    6 * event_count / previous_hour AS burst_factor, if(burst_factor >= 10, '10x', '5x') AS burst_level
FROM counts
WINDOW hour_before AS (ORDER BY window_start RANGE INTERVAL 60 MINUTES PRECEDING EXCLUDE CURRENT ROW)
QUALIFY burst_factor >= 5
