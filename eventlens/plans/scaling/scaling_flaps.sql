WITH changes AS (
    SELECT service, tick_at, replicas - lag(replicas) OVER (PARTITION BY service ORDER BY tick_at) AS step
    FROM (SELECT DISTINCT * FROM scaler_ticks WHERE replicas >= 1)
    QUALIFY step <> 0
), judged AS (
    SELECT *,
        sign(step) <> sign(lag(step) OVER history) AND tick_at <= lag(tick_at) OVER history + INTERVAL 120 SECONDS
            AS is_flap
    FROM changes
    WINDOW history AS (PARTITION BY service ORDER BY tick_at)
)
SELECT service, count(*) FILTER (step > 0) AS scale_ups, count(*) FILTER (step < 0) AS scale_downs,
    coalesce(max(abs(step)), 0) AS largest_step, count(*) FILTER (is_flap) AS flaps
FROM (SELECT DISTINCT service FROM scaler_ticks) LEFT JOIN judged USING (service)
GROUP BY service
