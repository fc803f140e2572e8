"""Event-time streaming queries, run as batch operators over each micro-batch and a small amount of saved state.

The *horizon* is a custom watermark: the maximum event time of the slowest input minus the allowed lateness. Results
before it are final. Unlike Spark's watermark, it has microsecond precision, and late rows are written to a table next
to the output instead of being silently dropped.

Inputs must not have a batch size limit. Each batch then consumes the whole backlog, so file order does not matter.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.times import MINUTE, to_micros
from eventlens.session import cached
from eventlens.sources import folders
from eventlens.streaming.carry_over import BatchStateStore
from eventlens.streaming.runner import Batch, Runner

LATENESS_SECONDS = MINUTE

# In epoch microseconds; earlier than any timestamp that Spark accepts.
_MIN_TIME_SENTINEL = -(2**56)


def late_rows_path(output: str) -> str:
    """Return the path of the table of late rows for ``output``."""
    return f"{output.rstrip('/')}_late"


def finalized_rows_path(output: str) -> str:
    """Return the path of the append-only part of ``output``, which downstream streams can safely read."""
    return f"{output}/final"


@dataclass(frozen=True)
class WatermarkedBatch:
    """A micro-batch with its on-time rows per input, the previous and current watermarks, and the max event time seen."""

    batch: Batch
    inputs: Sequence[DataFrame]
    previous_horizon: Column
    horizon: Column
    latest: Column

    def publish(
        self, df: DataFrame, is_final: Column, output: str, *columns: str
    ) -> None:
        """Append the final rows to ``output`` and overwrite its provisional rows with the rest."""
        df.where(~is_final).select(*columns).write.parquet(
            f"{output}/provisional", mode="overwrite"
        )
        folders.append_segment(
            df.where(is_final).select(*columns),
            finalized_rows_path(output),
            self.batch.name,
        )


def foreach_watermarked_batch(
    inputs: Sequence[tuple[DataFrame, str]],
    batch_handler: Callable[[WatermarkedBatch], None],
    late_path: str,
    runner: Runner,
    lateness_seconds: float = LATENESS_SECONDS,
) -> StreamingQuery:
    """Call ``batch_handler`` for each micro-batch and write late rows to ``late_path``.

    ``inputs`` pairs each stream with the name of its event-time column.
    """
    input_index = col("_input")
    event_micros = col("_at")
    tagged_streams = [
        stream.withColumns({"_input": lit(index), "_at": unix_micros(time_column)})
        for index, (stream, time_column) in enumerate(inputs)
    ]

    def get_max_times_path(batch_id: int) -> str:
        return f"{runner.checkpoint}/clocks/{batch_id % 2}"

    def process_batch(batch: Batch) -> None:
        spark = batch.rows.sparkSession
        max_times = [_MIN_TIME_SENTINEL] * len(inputs)
        if batch.number:
            max_times = json.loads(
                folders.read_text_file(spark, get_max_times_path(batch.number - 1))
            )
        previous_watermark = min(max_times) - to_micros(lateness_seconds)
        for index, earliest, latest in (
            batch.rows.groupBy(input_index)
            .agg(F.min(event_micros), F.max(event_micros))
            .collect()
        ):
            max_times[index] = max(max_times[index], latest)
            if earliest < previous_watermark:
                folders.append_segment(
                    batch.rows.where(event_micros < previous_watermark).drop(
                        "_input", "_at"
                    ),
                    late_path,
                    batch.name,
                )
        on_time_inputs = [
            batch.rows.where(
                (input_index == index) & (event_micros >= previous_watermark)
            ).select(*stream.columns)
            for index, (stream, _) in enumerate(inputs)
        ]
        time_bounds = (
            previous_watermark,
            min(max_times) - to_micros(lateness_seconds),
            max(max_times),
        )
        batch_handler(
            WatermarkedBatch(
                batch,
                on_time_inputs,
                *(timestamp_micros(lit(micros)) for micros in time_bounds),
            )
        )
        folders.write_text_file(
            spark, get_max_times_path(batch.number), json.dumps(max_times)
        )

    return runner.each_batch(
        reduce(lambda acc, df: acc.unionByName(df, True), tagged_streams), process_batch
    )


def maintain_window_aggregates(
    stream: DataFrame,
    time_column: str,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    merge_partials: Callable[[DataFrame], DataFrame],
    output: str,
    runner: Runner,
    lateness_seconds: float = LATENESS_SECONDS,
) -> StreamingQuery:
    """Maintain a table of windowed aggregates. Closed windows are appended once; only open windows are rewritten.

    ``pre_aggregate`` reduces new rows to partial aggregates, with ``needed_until`` set to the end of their last window.
    ``merge_partials`` combines partial aggregates into windows, each with a ``finished_at`` timestamp.
    """

    def update_windows(watermarked_batch: WatermarkedBatch) -> None:
        new_partials = pre_aggregate(watermarked_batch.inputs[0])
        state_store = BatchStateStore(runner, new_partials.schema.toDDL())
        with cached(
            new_partials.unionByName(state_store.before(watermarked_batch.batch))
        ) as partials:
            with cached(
                merge_partials(partials).where(
                    col("finished_at") > watermarked_batch.previous_horizon
                )
            ) as windows:
                is_final = col("finished_at") <= watermarked_batch.horizon
                watermarked_batch.publish(
                    windows, is_final, output, *windows.drop("finished_at").columns
                )
            state_store.leave(
                watermarked_batch.batch,
                partials.where(col("needed_until") > watermarked_batch.horizon),
            )

    return foreach_watermarked_batch(
        [(stream, time_column)],
        update_windows,
        late_rows_path(output),
        runner,
        lateness_seconds,
    )
