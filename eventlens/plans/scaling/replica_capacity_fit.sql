SELECT service, count(*) FILTER (saturated) AS saturated_ticks,
    sum(out_rate * replicas) FILTER (saturated) / sum(replicas ** 2) FILTER (saturated) AS rate_per_replica,
    max(in_rate) FILTER (isfinite(in_rate)) AS peak_in_rate,
    CASE WHEN rate_per_replica > 0 THEN peak_in_rate / rate_per_replica END AS replicas_for_peak
FROM (
    SELECT DISTINCT *,
        isfinite(consumer_lag) AND consumer_lag > 250 AND isfinite(out_rate) AND replicas >= 1 AS saturated
    FROM scaler_ticks
)
GROUP BY service
HAVING saturated_ticks > 0
