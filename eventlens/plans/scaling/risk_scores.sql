SELECT service, tick_at, rate_trend, 0.45 * consumer_lag / 250 AS lag_term, 0.35 * p95_delay_ms / 1200 AS delay_term,
    0.25 * greatest(rate_trend, 0) AS trend_term, 0.2::DOUBLE * replicas / 15 AS cost_term,
    pressure - cost_term AS risk_score,
    CASE WHEN isnan(risk_score) THEN 'mid' WHEN risk_score > 1 THEN 'high' WHEN risk_score < 0.35 THEN 'low' ELSE 'mid'
    END AS band
FROM {{trended_ticks}}
