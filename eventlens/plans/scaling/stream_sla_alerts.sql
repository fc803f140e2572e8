WITH readings AS (
    SELECT service, 'delay' AS alert_name, tick_at, p95_delay_ms AS observed, observed > 1200 AS above FROM scaler_ticks
    UNION
    SELECT service, 'lag', tick_at, consumer_lag, consumer_lag > 250 FROM scaler_ticks
), evidence AS (
    SELECT *,
        CASE
            WHEN above AND lag(above) OVER alert THEN 'raised'
            WHEN NOT (above OR lag(above) OVER alert OR lag(above, 2) OVER alert) THEN 'cleared'
        END AS transition
    FROM readings
    WHERE NOT isnan(observed)
    WINDOW alert AS (PARTITION BY service, alert_name ORDER BY tick_at)
)
SELECT service, alert_name, tick_at, transition, observed
FROM evidence
WHERE transition IS NOT NULL
QUALIFY transition <> lag(transition, 1, 'cleared') OVER (PARTITION BY service, alert_name ORDER BY tick_at)
