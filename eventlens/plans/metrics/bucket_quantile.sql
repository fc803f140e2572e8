WITH histograms AS (
    SELECT service, tick_at, list(le::DOUBLE ORDER BY le::DOUBLE) AS bounds, list(rate ORDER BY le::DOUBLE) AS counts,
        0.95 * max(rate) AS wanted
    FROM {{bucket_rates}}
    WHERE try_cast(le AS DOUBLE) IS NOT NULL
    GROUP BY service, tick_at
), located AS (
    SELECT *, list_position([c >= wanted FOR c IN counts], true) AS i,
        coalesce(bounds[i - 1], 0) AS lower_bound, coalesce(list_max(counts[:i - 1]), 0) AS below
    FROM histograms
)
SELECT service, tick_at,
    CASE
        WHEN wanted <= 0 OR len(bounds) < 2 OR isfinite(bounds[-1]) THEN 'NaN'::DOUBLE
        WHEN i = len(bounds) THEN lower_bound
        ELSE lower_bound + (bounds[i] - lower_bound) * (wanted - below) / (counts[i] - below)
    END AS p95_delay_ms
FROM located
