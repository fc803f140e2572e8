-- Every series' extrapolated rate at each 30-second tick, over five minutes for buckets and one for the rest.
WITH in_range AS (
    SELECT *, CASE WHEN metric_name LIKE '%bucket' THEN 300 ELSE 60 END AS span,
        unnest(generate_series(
            time_bucket(INTERVAL 30 SECONDS, sampled_at), sampled_at + to_seconds(span), INTERVAL 30 SECONDS
        )) AS tick_at
    FROM {{finite_points}}
), ranges AS (
    SELECT service, pod, metric_name, label_text, tick_at, span, any_value(label_map) AS label_map,
        sum(increment) FILTER (before_at >= tick_at - to_seconds(span)) AS increase,
        arg_min(sample_value, sampled_at) AS first_value,
        epoch(max(sampled_at) - min(sampled_at)) AS covered,
        covered / (count(*) - 1) AS gap,
        span - epoch(tick_at - min(sampled_at)) AS whole_head,
        epoch(tick_at - max(sampled_at)) AS tail
    FROM in_range
    WHERE tick_at >= sampled_at
    GROUP BY service, pod, metric_name, label_text, tick_at, span
    HAVING count(*) >= 2
)
SELECT *,
    if(increase > 0 AND first_value >= 0, least(whole_head, covered * first_value / increase), whole_head) AS head,
    increase * (covered + if(head >= 1.1 * gap - 1e-9, gap / 2, head) + if(tail >= 1.1 * gap - 1e-9, gap / 2, tail))
        / covered / span AS rate
FROM ranges
