"""Export the pipeline's own telemetry: counters as metric samples, and consumer positions as polled offsets.

Both tables have the same schema as their scraped counterparts, so the rate, quantile and lag operators can read them
directly.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    create_map,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.numbers import sum_or_zero
from eventlens.functions.times import ceil_time
from eventlens.operators import delivery
from eventlens.operators.offsets import unread_messages
from eventlens.operators.ordered import (
    AggregateFn,
    get_latest_rows,
    running_aggregates_on_grid,
)
from eventlens.operators.signals import DEFAULT_METRIC_NAMES, SCRAPE_SECONDS, Metrics
from eventlens.sources.folders import scratch_tables
from eventlens.sources.log import EventLog
from eventlens.streaming.carry_over import BatchStateStore
from eventlens.streaming.horizon import (
    WatermarkedBatch,
    foreach_watermarked_batch,
    late_rows_path,
)
from eventlens.streaming.runner import Runner

PRODUCER, CONSUMER = "producer", "consumer"
DEFAULT_SERVICE = "shop"


def export_producer_metrics(
    send_attempts: DataFrame,
    output: str,
    runner: Runner,
    service: str = DEFAULT_SERVICE,
    sample_seconds: int = SCRAPE_SECONDS,
    names: Metrics = DEFAULT_METRIC_NAMES,
) -> StreamingQuery:
    """Export each producer's sent and failed counters to ``output``, sampled from its first attempt to its last."""

    def build_samples(totals: DataFrame) -> DataFrame:
        values = {names.sent: col("sent"), names.failed: col("failed")}
        return _to_samples(
            totals,
            service,
            [
                _series_struct(name, value, job=PRODUCER)
                for name, value in values.items()
            ],
        )

    def process_batch(watermarked: WatermarkedBatch) -> None:
        grouped = watermarked.inputs[0].groupBy(
            "pod", ceil_time("attempted_at", sample_seconds).alias("at")
        )
        counts = grouped.agg(
            count_if(isnull("error_text")).alias("sent"),
            F.count("error_text").alias("failed"),
        )
        _extend_grid(
            watermarked,
            runner,
            counts,
            F.sum,
            sample_seconds,
            build_samples,
            f"{output}/{PRODUCER}",
        )

    return foreach_watermarked_batch(
        [(send_attempts, "attempted_at")],
        process_batch,
        f"{late_rows_path(output)}/{PRODUCER}",
        runner,
    )


def export_consumer_metrics(
    deliveries: DataFrame,
    log: EventLog,
    output: str,
    runner: Runner,
    service: str = DEFAULT_SERVICE,
    sample_seconds: int = SCRAPE_SECONDS,
    names: Metrics = DEFAULT_METRIC_NAMES,
) -> StreamingQuery:
    """Export each consumer's processed counter and delay histogram to ``output``, from its first delivery to its last.

    A delivery is counted only if its message is in the log and has an event creation time.
    """
    delay = col("delay_ms")
    processed = col("processed")
    buckets = {
        str(bound): col(f"within_{bound}") for bound in delivery.DELAY_BOUNDS_MS
    } | {"+Inf": processed}

    def build_samples(totals: DataFrame) -> DataFrame:
        values = {
            names.processed: processed,
            names.delay_count: processed,
            names.delay_sum: col("delay_sum"),
        }
        counters = [
            _series_struct(name, value, job=CONSUMER) for name, value in values.items()
        ]
        histogram = [
            _series_struct(names.delay_bucket, count, job=CONSUMER, le=le)
            for le, count in buckets.items()
        ]
        return _to_samples(totals, service, counters + histogram)

    def process_batch(watermarked: WatermarkedBatch) -> None:
        (received,) = watermarked.inputs
        enriched = received.join(
            delivery.extract_creation_times(log.around(received)),
            delivery.LOG_POSITION_COLUMNS,
            "left",
        )
        counts = (
            delivery.with_delay(enriched, "received_at")
            .groupBy("pod", ceil_time("received_at", sample_seconds).alias("at"))
            .agg(
                F.count("created_ms").alias("processed"),
                sum_or_zero(delay.cast("double")).alias("delay_sum"),
                *(
                    count_if(delay <= bound).alias(f"within_{bound}")
                    for bound in delivery.DELAY_BOUNDS_MS
                ),
            )
        )
        _extend_grid(
            watermarked,
            runner,
            counts,
            F.sum,
            sample_seconds,
            build_samples,
            f"{output}/{CONSUMER}",
        )

    return foreach_watermarked_batch(
        [(deliveries, "received_at")],
        process_batch,
        f"{late_rows_path(output)}/{CONSUMER}",
        runner,
    )


def export_offsets(
    messages: DataFrame,
    deliveries: DataFrame,
    output: str,
    runner: Runner,
    group: str = DEFAULT_METRIC_NAMES.lag_group,
    topic: str = DEFAULT_METRIC_NAMES.lag_topic,
    poll_seconds: int = SCRAPE_SECONDS,
) -> StreamingQuery:
    """Export each partition's end offset and the group's committed offset at every poll since its first message.

    The committed offset is one past the highest offset received by any consumer, or -1 before the first delivery.
    """

    def build_polls(offsets: DataFrame) -> DataFrame:
        return offsets.where(isnotnull("appended")).select(
            lit(group).alias("consumer_group"),
            lit(topic).alias("topic"),
            col("log_partition").alias("partition_id"),
            col("at").alias("polled_at"),
            (col("appended") + 1).alias("end_offset"),
            coalesce(col("received") + 1, lit(-1)).alias("committed_offset"),
            "at",
        )

    def process_batch(watermarked: WatermarkedBatch) -> None:
        appended, received = (
            df.select(
                "log_partition",
                ceil_time(f"{name}_at", poll_seconds).alias("at"),
                df.log_offset.alias(name),
            )
            for df, name in zip(watermarked.inputs, ("appended", "received"))
        )
        grouped = appended.unionByName(received, allowMissingColumns=True).groupBy(
            "log_partition", "at"
        )
        max_offsets = grouped.agg(
            F.max("appended").alias("appended"), F.max("received").alias("received")
        )
        _extend_grid(
            watermarked,
            runner,
            max_offsets,
            F.max,
            poll_seconds,
            build_polls,
            output,
            ceil_time(watermarked.latest, poll_seconds),
        )

    inputs = [(messages.drop("payload"), "appended_at"), (deliveries, "received_at")]
    return foreach_watermarked_batch(
        inputs, process_batch, late_rows_path(output), runner
    )


def lag_samples(
    polls: DataFrame,
    service: str = DEFAULT_SERVICE,
    names: Metrics = DEFAULT_METRIC_NAMES,
) -> DataFrame:
    """Convert polled offsets to lag gauge samples. The value is null for a partition with no committed offset."""
    group = col("consumer_group")
    partition = col("partition_id").cast("string")
    gauge = _series_struct(
        names.lag,
        unread_messages(),
        consumergroup=group,
        topic=col("topic"),
        partition=partition,
    )
    return _to_samples(
        polls.withColumns({"pod": lit("broker"), "at": col("polled_at")}),
        service,
        [gauge],
    ).drop("at")


def with_replica_samples(
    samples: DataFrame, names: Metrics = DEFAULT_METRIC_NAMES
) -> DataFrame:
    """Add replica gauge samples that count the distinct consumers reporting at each sample time."""
    consumers = samples.where(col("metric_name") == names.processed).groupBy(
        "service", "sampled_at"
    )
    counts = consumers.agg(
        count_distinct("pod").alias("pods"), lit("deployment").alias("pod")
    )
    gauges = counts.select(
        "service",
        "pod",
        "sampled_at",
        inline(array(_series_struct(names.replicas, col("pods")))),
    )
    return samples.unionByName(gauges)


def _series_struct(metric_name: str, value: Column, **labels: Column | str) -> Column:
    label_map = create_map(
        *(lit(part) for label in labels.items() for part in label)
    ).cast("map<string, string>")
    fields = {
        "metric_name": lit(metric_name),
        "label_map": label_map,
        "sample_value": value.cast("double"),
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def _to_samples(
    readings: DataFrame, service: str, series: Sequence[Column]
) -> DataFrame:
    exploded = readings.select(
        lit(service).alias("service"), "pod", "at", inline(array(*series))
    )
    return exploded.selectExpr(
        "service",
        "pod",
        "metric_name",
        "label_map",
        "at AS sampled_at",
        "sample_value",
        "at",
    )


def _extend_grid(
    watermarked: WatermarkedBatch,
    runner: Runner,
    partials: DataFrame,
    aggregate_fn: AggregateFn,
    interval_seconds: int,
    format_output: Callable[[DataFrame], DataFrame],
    output: str,
    end_time: Column | None = None,
) -> None:
    """Extend the result of ``running_aggregates_on_grid`` with a batch's partial aggregates and publish it.

    The columns of ``partials`` must be a key, ``at`` and the measures, in that order. In the state, each key's latest
    final row replaces all of its earlier partial aggregates.
    """
    key, _, *measures = partials.columns
    new_partials = partials.withColumn("published_to", lit(None).cast("timestamp"))
    is_final = col("at") < watermarked.horizon
    state_store = BatchStateStore(runner, new_partials.schema.toDDL())
    with scratch_tables(partials.sparkSession, "grid") as materialize:
        all_partials = materialize(
            new_partials.unionByName(state_store.before(watermarked.batch))
        )
        aggregations = {**dict.fromkeys(measures, aggregate_fn), "published_to": F.max}
        grid = materialize(
            running_aggregates_on_grid(
                all_partials, [key], aggregations, interval_seconds, end_time
            )
        )
        results = format_output(grid.where(~col("at").eqNullSafe(col("published_to"))))
        watermarked.publish(results, is_final, output, *results.drop("at").columns)
        latest_final_rows = get_latest_rows(
            grid.where(is_final), [key], "at", 1
        ).withColumn("published_to", col("at"))
        state_store.leave(
            watermarked.batch,
            latest_final_rows.unionByName(all_partials.where(~is_final)),
        )
