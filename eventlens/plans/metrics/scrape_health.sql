WITH scrapes AS (
    SELECT *, epoch(sampled_at - lag(sampled_at) OVER (PARTITION BY service, pod ORDER BY sampled_at)) AS gap
    FROM (SELECT DISTINCT service, pod, sampled_at FROM metric_samples)
), drops AS (
    SELECT DISTINCT service, pod, sampled_at, dropped
    FROM {{finite_points}}
    WHERE dropped AND ends_with(metric_name, '_total')
)
SELECT service, pod, count(*) AS scrape_count, min(sampled_at) AS first_scrape, max(sampled_at) AS last_scrape,
    count(*) FILTER (gap > 7.5) AS missed_gaps, count(*) FILTER (gap > 300) AS outages,
    max(gap) AS longest_gap_seconds, count(dropped) AS restarts
FROM scrapes LEFT JOIN drops USING (service, pod, sampled_at)
GROUP BY service, pod
