"""Compare sketch-based estimates with exact results."""

import math

import pytest
from pyspark.sql.functions import col, lit

from eventlens.operators.delivery import delay_percentiles
from eventlens.operators.reports import approx_distinct_users
from eventlens.plans import delivery, reports
from tests.builders import timestamp_at, collect_rows
from tests.comparison import fetch_sql_rows

EXACT_USERS_SQL = """
WITH visits AS (
    SELECT event_time::DATE AS event_date, category, user_id FROM event_lake
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_date, category, count(*) AS events, count(DISTINCT user_id) AS daily, (
    SELECT count(DISTINCT user_id) FROM visits w
    WHERE w.category IS NOT DISTINCT FROM v.category AND w.event_date BETWEEN v.event_date - 6 AND v.event_date
) AS weekly
FROM visits v
GROUP BY event_date, category
"""


def test_approx_distinct_users_are_within_tolerance(spark, any_tables):
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(reports.distinct_users_approx(spark, any_tables))
    }
    exact = {row[:3]: row[3:] for row in fetch_sql_rows(EXACT_USERS_SQL, any_tables)}
    assert estimates == {
        key: pytest.approx(counts, rel=0.03) for key, counts in exact.items()
    }


def test_high_cardinality_sketch_is_accurate_and_ignores_order_and_duplicates(spark):
    user_id = (col("id") % 200_000).cast("string").alias("user_id")
    columns = (
        user_id,
        lit(timestamp_at(0)).alias("event_time"),
        lit("Books").alias("category"),
    )
    ascending, descending, with_duplicates = (
        collect_rows(
            approx_distinct_users(ids.select(*columns)), "daily_users", "weekly_users"
        )
        for ids in (
            spark.range(0, 200_000, 1, 1),
            spark.range(200_000, 0, -1, 1),
            spark.range(0, 500_000, 1, 7),
        )
    )
    assert (
        ascending
        == descending
        == with_duplicates
        == [pytest.approx((2e5, 2e5), rel=0.03)]
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, any_tables):
    delays_by_window = {}
    for received_at, delay in collect_rows(
        delivery.processing_delay(spark, any_tables), "received_at", "delay_ms"
    ):
        delays_by_window.setdefault(received_at.timestamp() // 600, []).append(delay)
    estimates = collect_rows(delivery.delay_percentiles_approx(spark, any_tables))
    assert len(estimates) == len(delays_by_window)
    for window_start, count, *percentiles in estimates:
        delays = sorted(delays_by_window[window_start.timestamp() / 600])
        assert count == len(delays)
        for q, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((q - 0.001) * count), 1)
            max_rank = min(math.ceil((q + 0.001) * count), count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_percentile_error_bound_holds_when_window_spans_partitions(spark):
    permuted_delay = (col("id") * 7919 % 400_000).alias("delay_ms")
    delays = spark.range(400_000, numPartitions=16).select(
        permuted_delay, lit(timestamp_at(0)).alias("received_at")
    )
    estimates = collect_rows(delay_percentiles(delays), "p50_ms", "p95_ms", "p99_ms")
    assert estimates == [pytest.approx((200_000, 380_000, 396_000), abs=400)]
