SELECT pod, le, count(*) FILTER (delay_ms <= le::DOUBLE) AS bucket_count, count(*) AS total_count,
    sum(delay_ms)::DOUBLE AS delay_sum_ms
FROM (SELECT *, unnest(['10', '50', '100', '250', '500', '1000', '5000', '+Inf']) AS le FROM {{delays}})
GROUP BY pod, le
