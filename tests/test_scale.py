"""Scalability tests for query plans, scan pruning, data skew and empty inputs."""

import contextlib
import io
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, row_number, sequence

from eventlens import schemas
from eventlens.operators import baskets, delivery, ordered, scaling, shoppers
from eventlens.operators.joins import join_summary
from eventlens.plans.registry import get_named_queries
from eventlens.sources.tables import table_log
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    make_df,
    make_lake_row,
    collect_rows,
)
from tests.comparison import assert_same_rows

QUERIES = get_named_queries()


def _get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.fixture
def nothing_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def saved_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that a job or micro-batch writes or checkpoints."""
    plans = []

    def capture_plans(cls: type, method: str, get_df) -> None:
        def wrapper(self, *args, original=getattr(cls, method), **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    for method in ("save", "parquet"):
        capture_plans(DataFrameWriter, method, lambda writer: writer._df)
    return plans


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables_without_python_udfs_or_forced_broadcast(
    spark, empty_tables, nothing_is_small, saved_plans, name
):
    result_df = QUERIES[name](spark, empty_tables)
    assert not re.search(
        "Broadcast|CartesianProduct|Python|Pandas|InArrow",
        "".join([*saved_plans, _get_query_plan(result_df)]),
    )
    expected_row_counts = {
        "running_totals_job": 1,
        "store_totals": 1,
        "late_event_audit": 4,
    }
    assert len(result_df.collect()) == expected_row_counts.get(name, 0)


@pytest.mark.parametrize(
    "name, pushed_filter, columns",
    [
        (
            "revenue_by_category",
            "EqualTo(event_type,purchase)",
            "event_type,product_id,price",
        ),
        (
            "top_products",
            "EqualTo(event_type,purchase)",
            "product_id,event_type,price,category",
        ),
        ("traffic_bursts", "IsNotNull(event_time)", "event_time"),
        (
            "counter_rate",
            "EndsWith(metric_name,_total)",
            "service,pod,metric_name,label_map,sampled_at,sample_value",
        ),
        (
            "recovery_episodes",
            "IsNotNull(p95_delay_ms)",
            "service,tick_at,p95_delay_ms",
        ),
        ("delivery_audit", "", "log_partition,log_offset"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tables, name, pushed_filter, columns
):
    plan = _get_query_plan(QUERIES[name](spark, tables))
    assert pushed_filter in plan
    widest_scan = max(re.findall(r"ReadSchema: struct<(.*)>", plan), key=len)
    assert ",".join(re.findall(r"(\w+):", widest_scan)) == columns


@pytest.mark.parametrize(
    "name", ["enrich_events", "conform_events", "price_loss_audit", "delay_histogram"]
)
def test_payloads_are_parsed_once(spark, tables, name):
    assert _get_query_plan(QUERIES[name](spark, tables)).count("from_json") == 1


def test_lookback_window_splits_hot_key_into_bounded_partitions(spark):
    ticks_df = spark.range(100_000).selectExpr(
        "'hot' AS service", "timestamp_seconds(30 * id) AS tick_at"
    )

    def with_row_number(df, window):
        return df.withColumn("rows_so_far", row_number().over(window))

    numbered_df = ordered.apply_lookback_window(
        ticks_df, scaling.tick_timeline(), 2, with_row_number
    )
    assert numbered_df.agg(F.count("*"), F.max("rows_so_far")).first() == (
        100_000,
        scaling.TICK_SLICE_SECONDS // 30 + 2,
    )


def test_timeline_splits_hot_key_burst_into_balanced_slices(spark):
    sends_df = spark.range(1_000_000).selectExpr(
        "'hot' AS pod",
        "timestamp_micros(50 * id) AS attempted_at",
        "IF(id % 400000 < 150000, '', NULL) AS error_text",
    )
    timeline = ordered.Timeline.by_share(sends_df, ["pod"], "attempted_at")
    slice_sizes = [
        size for _, size in sends_df.groupBy(timeline.slice_of).count().collect()
    ]
    assert len(slice_sizes) == 16 and max(slice_sizes) < 70_000
    outages = collect_rows(
        delivery.producer_outages(sends_df), "outage_seconds", "failed_sends"
    )
    assert outages == [(7.5, 150_000)] * 3


def test_join_summary_uses_adaptive_skew_join_for_hot_key(spark):
    session = spark.newSession()
    for setting in (
        "autoBroadcastJoinThreshold",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 10_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 20 = 0, id, 1) AS key"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
        F.sum("id"), F.max("count")
    )
    assert joined_df.collect() == [(sum(range(100_000)), 95_000)]
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_batch_log_lookup_pushes_down_partition_and_offset_filters(
    spark, data_dir, saved_plans
):
    tables = str(data_dir / "sf0.001")
    positions_df = (
        table_log(tables).read(spark).orderBy(*delivery.LOG_POSITION_COLUMNS).limit(3)
    )
    assert table_log(tables).around(positions_df).count() == 3
    QUERIES["stream_delay_metrics"](spark, tables)
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(log_partition",
        "".join(saved_plans),
    )
    assert "LessThanOrEqual(log_offset" in _get_query_plan(
        table_log(tables).around(positions_df)
    )


def test_funnel_handles_outlier_timestamp_without_exploding_rows(spark):
    events = [
        make_lake_row("U1", event_type, "P1", n)
        for n, event_type in enumerate(["add_to_cart", "purchase", "add_to_cart"])
    ]
    lake_df = make_df(
        spark,
        schemas.LAKE_SCHEMA,
        [
            ("P1", "U1", "view_product", timestamp_at(0).replace(year=1), 1, None),
            *events,
        ],
    )
    funnel_df = shoppers.purchase_funnel(lake_df)
    assert "Generate" not in _get_query_plan(funnel_df)
    assert collect_rows(funnel_df) == [("P1", 1, 1, 1, 1.0)]


def test_bulk_order_is_counted_without_generating_all_pairs(spark):
    small_order_rows = [
        make_lake_row(user, "purchase", product, 0)
        for user, product in ("a1", "a2", "b3", "b4")
    ]
    bulk_order_df = make_df(
        spark, schemas.LAKE_SCHEMA, [make_lake_row("bulk", "purchase", None, 0)]
    ).withColumn(
        "product_id", explode(sequence(lit(1), lit(200_000)).cast("array<string>"))
    )
    pairs_df = baskets.find_copurchased_pairs(
        bulk_order_df.union(make_df(spark, schemas.LAKE_SCHEMA, small_order_rows))
    )
    assert_same_rows(
        collect_rows(pairs_df), [("1", "2", 2, 2, 2, 1.5), ("3", "4", 2, 2, 2, 1.5)]
    )


def test_tiling_large_baskets_preserves_pair_counts(spark):
    products_by_user = {
        f"U{step}": [f"P{number:02}" for number in range(0, 60, step)]
        for step in (1, 2, 3, 5, 7, 59)
    }
    lake_df = make_df(
        spark,
        schemas.LAKE_SCHEMA,
        [
            make_lake_row(user, "purchase", p, 0)
            for user in products_by_user
            for p in products_by_user[user]
        ],
    )
    pair_counts = Counter(
        pair
        for products in products_by_user.values()
        for pair in combinations(products, 2)
    )
    assert_same_rows(
        collect_rows(
            baskets.find_copurchased_pairs(lake_df, products_per_tile=4),
            "product_a",
            "product_b",
            "together",
        ),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 2],
    )
