-- Each run with the distinct ticks that it owns; NaN is turned into null.
SELECT r.*, t.tick_at, t.replicas,
    if(isnan(t.p95_delay_ms), NULL, t.p95_delay_ms) AS p95_delay_ms,
    if(isnan(t.consumer_lag), NULL, t.consumer_lag) AS consumer_lag,
    if(isnan(t.out_rate), NULL, t.out_rate) AS out_rate
FROM experiment_runs r
JOIN (SELECT DISTINCT * FROM scaler_ticks) t
    ON t.service = r.service AND t.tick_at >= r.started_at AND t.tick_at < r.ended_at
