"""Streaming monitor jobs that run on the event log and on append-only, file-based tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlens.jobs.layout import DataFolder
from eventlens.policy import DEPLOYED_POLICY, Policy
from eventlens.session import new_scratch_path
from eventlens.sources.folders import read_output
from eventlens.sources.log import EventLog
from eventlens.sources.tables import batch_bytes, read_table, stream_table, table_log
from eventlens.streaming import log_health, scaling, shoppers, totals
from eventlens.streaming.runner import Runner


@dataclass(frozen=True)
class Inputs:
    """Inputs available to a monitor: the event log, the directory of the other tables, and the scaling policy."""

    spark: SparkSession
    log: EventLog
    tables_dir: str
    policy: Policy = DEPLOYED_POLICY

    @classmethod
    def of_tables(cls, spark: SparkSession, tables_dir: str) -> "Inputs":
        """Create inputs that use the ``event_log`` table as the log."""
        return cls(spark, table_log(tables_dir, batch_bytes(spark)), tables_dir)

    def messages(self) -> DataFrame:
        """Stream the log in size-limited micro-batches, for queries that do not depend on message order."""
        return self.log.stream(self.spark)

    def all_messages(self) -> DataFrame:
        """Stream the log with the full backlog in each micro-batch, for time-based queries."""
        return self.log.without_intake_limit().stream(self.spark)

    def stream(self, table: str) -> DataFrame:
        """Stream a table with the full backlog in each micro-batch."""
        return stream_table(self.spark, self.tables_dir, table)

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, table)


# Each monitor binds its inputs to a streaming query, which then only needs an output path and a runner.
MONITORS: dict[str, Callable[[Inputs], Callable[[str, Runner], StreamingQuery]]] = {
    "abandoned_carts": lambda inputs: partial(
        shoppers.abandoned_carts, inputs.stream("event_lake")
    ),
    "category_revenue": lambda inputs: partial(
        totals.category_revenue, inputs.messages(), inputs.read("product_catalog")
    ),
    "cleaned_log": lambda inputs: partial(
        log_health.drop_resends, inputs.all_messages()
    ),
    "daily_totals": lambda inputs: partial(
        totals.merge_daily_totals, inputs.messages(), inputs.read("event_lake")
    ),
    "delay_metrics": lambda inputs: partial(
        log_health.streaming_delay_metrics, inputs.stream("deliveries"), inputs.log
    ),
    "gauge_snapshot": lambda inputs: partial(
        scaling.gauge_snapshot, inputs.stream("scaler_ticks"), policy=inputs.policy
    ),
    "heavy_users": lambda inputs: partial(shoppers.heavy_users, inputs.messages()),
    "log_rate": lambda inputs: partial(log_health.log_rate, inputs.all_messages()),
    "overdue": lambda inputs: partial(
        log_health.overdue_messages, inputs.all_messages(), inputs.stream("deliveries")
    ),
    "series_minutes": lambda inputs: partial(
        log_health.downsample_series, inputs.stream("metric_samples")
    ),
    "sla_alerts": lambda inputs: partial(
        scaling.sla_alerts, inputs.stream("scaler_ticks"), policy=inputs.policy
    ),
}


def run_monitor(
    name: str, inputs: Inputs, folder: DataFolder, drain: bool = False
) -> None:
    """Run the monitor ``name``, keeping its output table in the data folder up to date."""
    start_query = MONITORS[name](inputs)
    start_query(folder.path(name), folder.runner(name, drain)).awaitTermination()


def drain_monitor(
    spark: SparkSession, tables_dir: str, name: str, schema: str
) -> DataFrame:
    """Run a monitor on all available data in ``tables_dir``, writing to a scratch folder, and return its output."""
    folder = DataFolder(new_scratch_path(spark, name))
    run_monitor(name, Inputs.of_tables(spark, tables_dir), folder, drain=True)
    return read_output(spark, folder.path(name), schema)
