"""Event count, revenue and activity reports. Null grouping keys form their own group in every report."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    coalesce,
    col,
    count_if,
    date_add,
    desc,
    explode,
    get,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    window,
    xxhash64,
)

from eventlens.functions import shop
from eventlens.functions.numbers import sum_or_zero
from eventlens.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    shift,
    time_steps,
    utc_date,
)
from eventlens.operators.events import enrich_events, filter_events
from eventlens.operators.sizing import task_count

ACTIVITY_SECONDS = 10 * MINUTE


def event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_type").count()


def category_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("category").count()


def revenue_by_category(events: DataFrame) -> DataFrame:
    """Sum revenue for each category with purchases. Revenue is null if none of its purchases has a price."""
    purchases = filter_events(events, shop.PURCHASE)
    return purchases.groupBy("category").agg(
        F.sum(col("price").cast("double")).alias("total_revenue")
    )


def revenue_by_catalog_category(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run ``revenue_by_category`` on events without a category, pre-aggregating by product before the catalog join."""
    product_totals = (
        filter_events(events, shop.PURCHASE)
        .groupBy("event_type", "product_id")
        .agg(F.sum("price").alias("price"))
    )
    return revenue_by_category(enrich_events(product_totals, catalog))


def category_summary(events: DataFrame) -> DataFrame:
    """Return event count, purchase count and revenue per category. Revenue is null if there are no priced purchases."""
    return events.groupBy("category").agg(
        shop.event_count(),
        shop.purchases(),
        F.sum(shop.purchase_price()).alias("total_revenue"),
    )


def activity_by_window(
    events: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Count events per tumbling event-time ``window``, excluding empty windows and events with a null event time."""
    return events.groupBy(window("event_time", window_duration)).count()


def windowed_counts(
    events: DataFrame, window_duration: str = "10 seconds"
) -> DataFrame:
    """Count events per tumbling event-time ``window``, event type and category. Supports batch and streaming input."""
    return events.groupBy(
        window("event_time", window_duration), "event_type", "category"
    ).agg(shop.event_count())


def store_totals(events: DataFrame) -> DataFrame:
    """Return one row of ``total_events``, ``purchases`` and ``revenue`` from a single scan; zeros for empty input."""
    return events.agg(
        F.count("*").alias("total_events"), shop.purchases(), shop.revenue()
    )


def total_events(events: DataFrame) -> DataFrame:
    return store_totals(events).select("total_events")


def purchase_count(events: DataFrame) -> DataFrame:
    return store_totals(filter_events(events, shop.PURCHASE)).select("purchases")


def total_revenue(events: DataFrame) -> DataFrame:
    return store_totals(filter_events(events, shop.PURCHASE)).select("revenue")


def stacked_reports(events: DataFrame) -> DataFrame:
    """Compute the four standard reports in one scan, stacked and identified by the ``report`` column.

    Events are pre-aggregated by all three dimensions, so the grouping sets expand aggregated rows, not raw events.
    """
    dimensions = ("event_type", "category", "window_start")
    pre_aggregated = (
        events.withColumn("window_start", floor_time("event_time", ACTIVITY_SECONDS))
        .groupBy(*dimensions)
        .agg(
            shop.event_count(),
            shop.purchases(),
            F.sum(shop.purchase_price()).alias("total_revenue"),
        )
    )
    subtotals = pre_aggregated.groupingSets(
        [[name] for name in dimensions], *dimensions
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("event_count", "purchases", "total_revenue")
        ),
        *((grouping(name) == 0).alias(f"by_{name}") for name in dimensions),
    )
    report_names = array(
        when(col("by_event_type"), "event_counts"),
        when(col("by_category"), "category_counts"),
        when(col("by_category") & (col("purchases") > 0), "revenue"),
        when(col("window_start").isNotNull(), "time_analysis"),
    )
    is_revenue = col("report") == "revenue"
    return subtotals.withColumn("report", explode(array_compact(report_names))).select(
        "report",
        coalesce("event_type", "category").alias("group_name"),
        "window_start",
        shift("window_start", ACTIVITY_SECONDS).alias("window_end"),
        when(~is_revenue, col("event_count")).alias("event_count"),
        when(is_revenue, col("total_revenue")).alias("total_revenue"),
    )


def unstack_reports(stacked: DataFrame) -> Mapping[str, DataFrame]:
    """Split the stacked reports into DataFrames keyed by report name, each with its own columns."""
    count = col("event_count").alias("count")
    category = col("group_name").alias("category")
    report_cols = {
        "event_counts": (col("group_name").alias("event_type"), count),
        "category_counts": (category, count),
        "revenue": (category, "total_revenue"),
        "time_analysis": ("window_start", "window_end", count),
    }
    return {
        name: stacked.where(col("report") == name).select(*cols)
        for name, cols in report_cols.items()
    }


def daily_product_totals(events: DataFrame) -> DataFrame:
    return events.groupBy(utc_date("event_time").alias("event_date"), "product_id").agg(
        shop.event_count(), shop.purchases(), shop.revenue()
    )


def activity_rollup(events: DataFrame) -> DataFrame:
    """Roll up event counts, exact distinct users and revenue by day, category and event type, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes subtotal nulls from nulls in the data.
    """
    dimensions = ("event_date", "category", "event_type")
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    sum_exprs = [F.sum(name).alias(name) for name in ("event_count", "revenue")]
    user_count_cols = [f"users_at_{level}" for level in range(len(dimensions) + 1)]
    num_partitions = task_count(events)

    def is_first_user_row(level: int) -> Column:
        """Flag each user's first row in each group at ``level``, so distinct users can be summed like event counts."""
        group_key = struct("user_id", *dimensions[:level])
        prev_group_key = lag(group_key).over(
            Window.partitionBy("user_id").orderBy(*dimensions)
        )
        return isnotnull("user_id") & ~group_key.eqNullSafe(prev_group_key)

    return (
        events.withColumn("event_date", utc_date("event_time"))
        .repartition(num_partitions, *dimensions, "user_id")
        .groupBy(*dimensions, "user_id")
        .agg(shop.event_count(), shop.revenue())
        .repartition(num_partitions, "user_id")
        .withColumns(
            {
                name: is_first_user_row(level)
                for level, name in enumerate(user_count_cols)
            }
        )
        .groupBy(*dimensions)
        .agg(*sum_exprs, *(count_if(name).alias(name) for name in user_count_cols))
        .rollup(*dimensions)
        .agg(depth, *sum_exprs, array(*map(F.sum, user_count_cols)).alias("users"))
        .select(
            "depth",
            *dimensions,
            "event_count",
            get("users", "depth").alias("user_count"),
            "revenue",
        )
    )


def top_products(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by revenue in each category, with their share of total category revenue."""
    product_totals = (
        filter_events(events, shop.PURCHASE)
        .where(col("product_id").isNotNull() & col("price").isNotNull())
        .groupBy("category", "product_id")
        .agg(shop.purchases(), shop.revenue())
    )
    category_totals = product_totals.groupBy(col("category").alias("of_category")).agg(
        F.sum("revenue").alias("total")
    )
    rank_window = Window.partitionBy("category").orderBy(desc("revenue"), "product_id")
    # Filtering directly on the rank lets each task apply the limit locally before the shuffle.
    top_ranked = product_totals.withColumn(
        "revenue_rank", row_number().over(rank_window)
    ).where(col("revenue_rank") <= limit)
    return top_ranked.join(
        category_totals, col("category").eqNullSafe(col("of_category"))
    ).select(
        "category",
        "revenue_rank",
        "product_id",
        "purchases",
        "revenue",
        try_divide("revenue", "total").alias("revenue_share"),
    )


def traffic_bursts(events: DataFrame) -> DataFrame:
    """Find ten-minute windows whose event rate is at least 5x or 10x that of the preceding hour."""
    window_counts = (
        events.where(col("event_time").isNotNull())
        .groupBy(floor_time("event_time", ACTIVITY_SECONDS).alias("counted_in"))
        .count()
    )
    # Fan out each window's count to the windows of the next hour to avoid a global sort.
    target_windows = time_steps(
        "counted_in", shift("counted_in", HOUR), ACTIVITY_SECONDS
    )
    is_current_window = col("window_start") == col("counted_in")
    burst_factor = try_divide(
        HOUR // ACTIVITY_SECONDS * col("event_count"), col("previous_hour")
    )
    return (
        window_counts.withColumn("window_start", explode(target_windows))
        .groupBy("window_start")
        .agg(
            sum_or_zero(when(is_current_window, col("count"))).alias("event_count"),
            sum_or_zero(when(~is_current_window, col("count"))).alias("previous_hour"),
        )
        .withColumn("burst_factor", burst_factor)
        .where(col("burst_factor") >= 5)
        .withColumn(
            "burst_level", when(col("burst_factor") >= 10, "10x").otherwise("5x")
        )
    )


def approx_distinct_users(events: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users per category.

    Weekly estimates use the union of daily HyperLogLog sketches. The standard error is 1.04 / sqrt(2 ** precision_bits).
    """

    def estimate_cardinality(sketch: Column) -> Column:
        # An unmerged sketch's estimate depends on input order. A self-union makes it order-independent.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    # Hash first so that empty user IDs are counted; a sketch of strings would skip them.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), precision_bits)
    daily_sketches = (
        events.where(col("user_id").isNotNull() & col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("day"), "category")
        .agg(shop.event_count(), user_sketch.alias("users"))
    )
    is_current_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", col("age")).alias("event_date"), "category")
        .agg(
            F.max(when(is_current_day, col("event_count"))).alias("event_count"),
            F.max(when(is_current_day, estimate_cardinality(col("users")))).alias(
                "daily_users"
            ),
            estimate_cardinality(hll_union_agg("users")).alias("weekly_users"),
        )
        .where(col("event_count").isNotNull())
    )
