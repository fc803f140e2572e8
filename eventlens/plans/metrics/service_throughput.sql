SELECT service, tick_at,
    sum(rate) FILTER (metric_name = 'events_sent_total') AS in_rate,
    sum(rate) FILTER (metric_name = 'events_processed_total') AS out_rate,
    sum(rate) FILTER (metric_name = 'events_failed_total') AS fail_rate
FROM {{counter_rates}}
GROUP BY service, tick_at
HAVING coalesce(in_rate, out_rate, fail_rate) IS NOT NULL
