-- The distinct ticks with fallbacks, their position, their trend, and their risk before the cost term.
SELECT *,
    row_number() OVER history AS position,
    (in_rate - lag(in_rate, 1, 0) OVER history) / greatest(lag(in_rate, 1, 0) OVER history, 0.1) AS rate_trend,
    0.45 * consumer_lag / 250 + 0.35 * p95_delay_ms / 1200 + 0.25 * greatest(rate_trend, 0) AS pressure
FROM (
    SELECT DISTINCT service, tick_at,
        coalesce(consumer_lag, 0) AS consumer_lag, coalesce(p95_delay_ms, 0) AS p95_delay_ms,
        coalesce(in_rate, 0) AS in_rate, coalesce(out_rate, 0) AS out_rate,
        coalesce(nullif(replicas, 0), 1) AS replicas
    FROM scaler_ticks
)
WINDOW history AS (PARTITION BY service ORDER BY tick_at)
