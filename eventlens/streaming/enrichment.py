"""Streaming sinks for enriched events: the data lake, the document store and the window counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, struct, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.times import DAY, to_micros
from eventlens.operators.events import LAKE_COLUMNS
from eventlens.operators.reports import windowed_counts
from eventlens.sources.documents import DocumentStore
from eventlens.streaming.runner import Runner

WINDOW_COUNTS = "window STRUCT<start TIMESTAMP, end TIMESTAMP>, event_type STRING, category STRING, event_count BIGINT"

# Longer than the interval from year 0 to the Unix epoch.
_EPOCH_SHIFT_MICROS = to_micros(2_000 * 365 * DAY)


def with_watermark(events: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """Add a watermark that closes a window once event time is ``lateness`` past its end, dropping later arrivals."""
    return events.withWatermark("event_time", lateness)


def write_lake(events: DataFrame, output: str, runner: Runner) -> StreamingQuery:
    """Append all enriched events to the lake, including late and malformed ones."""
    return runner.append_parquet(events.select(*LAKE_COLUMNS), output)


def write_documents(
    events: DataFrame, store: DocumentStore, runner: Runner
) -> StreamingQuery:
    return runner.each_batch(events, lambda batch: store.append(batch.rows, batch.name))


def write_window_counts(
    events: DataFrame,
    output: str,
    runner: Runner,
    window_duration: str = "10 seconds",
    lateness: str = "1 minute",
) -> StreamingQuery:
    """Append each window's counts by event type and category once, when it closes, and evict its state.

    Spark's watermark starts at the Unix epoch and would drop earlier events. To keep them, event times are shifted
    forward by a whole number of windows (about 2,000 years) before aggregating, and the window bounds are shifted back.
    """
    window_micros = unix_micros(
        timestamp_micros(lit(0)) + lit(window_duration).cast("interval")
    )
    shift_micros = lit(_EPOCH_SHIFT_MICROS) + pmod(
        lit(-_EPOCH_SHIFT_MICROS), window_micros
    )
    shifted_events = events.withColumn(
        "event_time", _shift_timestamp("event_time", shift_micros)
    )
    window = struct(
        *(
            _shift_timestamp(f"window.{bound}", -shift_micros).alias(bound)
            for bound in ("start", "end")
        )
    )
    counts = windowed_counts(
        with_watermark(shifted_events, lateness), window_duration
    ).withColumn("window", window)
    return runner.append_parquet(counts, output)


def _shift_timestamp(time_column: str, shift_micros: Column) -> Column:
    return timestamp_micros(unix_micros(time_column) + shift_micros)
