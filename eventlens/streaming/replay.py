"""Replay historical data through a streaming query in chunks, restarting the query for each chunk."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.numbers import bucket_index
from eventlens.session import new_scratch_path
from eventlens.sources import folders
from eventlens.streaming.runner import Runner


class Replay:
    """Expose a table as a ``stream``, chunked on ``time_column`` at the inclusive upper bounds ``cutoffs_micros``."""

    def __init__(
        self, table: DataFrame, time_column: str, cutoffs_micros: Sequence[int]
    ):
        self._spark = table.sparkSession
        scratch_path = new_scratch_path(self._spark, "replay")
        self._waiting = f"{scratch_path}/waiting"
        self._arrived = f"{scratch_path}/arrived"
        chunked = table.withColumn(
            "instalment", bucket_index(unix_micros(time_column), cutoffs_micros)
        )
        chunked.write.partitionBy("instalment").parquet(self._waiting)
        partition_dirs = folders.list_visible_names(self._spark, self._waiting)
        self.instalments = sorted(
            partition_dirs, key=lambda name: int(name.removeprefix("instalment="))
        )
        folders.make_folder(self._spark, self._arrived)
        self.stream = folders.stream_folder(
            self._spark, self._arrived, table.schema.toDDL()
        )

    def deliver_next(self) -> None:
        partition_dir = self.instalments.pop(0)
        folders.move_path(
            self._spark,
            f"{self._waiting}/{partition_dir}",
            f"{self._arrived}/{partition_dir}",
        )


def run_to_completion(
    start_query: Callable[..., StreamingQuery], schema: str, *inputs: object
) -> DataFrame:
    """Run ``start_query(*inputs, output, runner)`` to completion in a scratch directory and return its output.

    Each ``Replay`` input is replaced by its stream, and the query processes all available data after each chunk.
    Multiple replays are aligned so that their last chunks are delivered together.
    """
    replays = [source for source in inputs if isinstance(source, Replay)]
    query_args = [
        source.stream if isinstance(source, Replay) else source for source in inputs
    ]
    spark = query_args[0].sparkSession
    scratch_path = new_scratch_path(spark, "stream")
    output = f"{scratch_path}/output"
    runner = Runner(f"{scratch_path}/checkpoint", drain=True)
    for remaining in range(
        max((len(replay.instalments) for replay in replays), default=1), 0, -1
    ):
        for replay in replays:
            if len(replay.instalments) == remaining:
                replay.deliver_next()
        with _state_partition_per_core(spark):
            query = start_query(*query_args, output, runner)
        query.awaitTermination()
    return folders.read_output(spark, output, schema)


@contextmanager
def _state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core, unless the session sets the count explicitly.

    Adaptive query execution cannot coalesce Spark's default of 200 partitions for stateful operators.
    """
    config_key = "spark.sql.shuffle.partitions"
    with ExitStack() as stack:
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
            stack.callback(spark.conf.unset, config_key)
        yield
