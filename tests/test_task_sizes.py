"""Tests that in-memory operators scale their task count with the input, keeping rows per task bounded."""

import pytest
from pyspark.sql import DataFrame

from eventlens.learning.recommendations import recommend_products
from eventlens.operators import reports, series, sizing
from eventlens.session import materialize
from tests.usage import measure_max_task_shuffle_rows

ROWS_PER_TASK = 1_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def lake(spark) -> DataFrame:
    events_df = spark.range(30_000).selectExpr(
        "concat('P', id % 53) AS product_id",
        "concat('U', id DIV 6) AS user_id",
        "'purchase' AS event_type",
        "timestamp_seconds(id % 3 * 86400) AS event_time",
        "10 AS price",
        "concat('C', id % 53 % 4) AS category",
    )
    return materialize(events_df)


def test_recommendations_task_size_is_bounded(spark, lake):
    assert (
        measure_max_task_shuffle_rows(spark, lambda: recommend_products(lake).collect())
        < 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize("operator", [series.finite_points, series.downsample])
def test_single_long_series_task_size_is_bounded(spark, operator):
    samples_df = spark.range(30_000).selectExpr(
        "'shop' AS service",
        "'pod' AS pod",
        "'lag' AS metric_name",
        "map('topic', 'events') AS label_map",
        "timestamp_seconds(5 * id) AS sampled_at",
        "double(id) AS sample_value",
    )
    assert (
        measure_max_task_shuffle_rows(
            spark, lambda: operator(materialize(samples_df)).collect()
        )
        < 2 * ROWS_PER_TASK
    )


def test_activity_rollup_task_size_is_bounded(spark, lake):
    assert (
        measure_max_task_shuffle_rows(
            spark, lambda: reports.activity_rollup(lake).collect()
        )
        < 2 * ROWS_PER_TASK
    )
