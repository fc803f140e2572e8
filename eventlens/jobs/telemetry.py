"""Jobs that export the pipeline's own telemetry and derive scaling recommendations from it."""

from functools import partial

from pyspark.sql import DataFrame

from eventlens import schemas
from eventlens.jobs.layout import DataFolder
from eventlens.jobs.monitoring import Inputs
from eventlens.operators.signals import (
    DEFAULT_METRIC_NAMES,
    DEFAULT_SIGNAL_CONFIG,
    SCRAPE_SECONDS,
    Metrics,
    Ranges,
)
from eventlens.sources import folders
from eventlens.streaming import telemetry
from eventlens.streaming.horizon import finalized_rows_path
from eventlens.streaming.runner import QueryGroup
from eventlens.streaming.scaling import write_recommendations_from_samples
from eventlens.streaming.telemetry import CONSUMER, DEFAULT_SERVICE, PRODUCER


class Telemetry:
    """Streaming queries that write a data folder's ``metric_samples``, ``partition_offsets`` and ``advised_ticks``.

    Each query has its own checkpoint and resumes from it regardless of which job starts the query.
    """

    def __init__(
        self,
        inputs: Inputs,
        folder: DataFolder,
        drain: bool = False,
        service: str = DEFAULT_SERVICE,
        sample_seconds: int = SCRAPE_SECONDS,
        names: Metrics = DEFAULT_METRIC_NAMES,
    ):
        self._inputs = inputs
        self._folder = folder
        self._drain = drain
        self._service = service
        self._sample_seconds = sample_seconds
        self._names = names
        self._runner = folder.runner("telemetry", drain)

    def export_metrics(self) -> None:
        """Export the producer and consumer counters and the delay histogram as metric samples."""
        with QueryGroup() as queries:
            self._start_metrics(queries)
            queries.wait_for(all if self._drain else any)

    def export_offsets(self) -> None:
        """Export periodic samples of the log end offsets and the consumer group's offsets."""
        with QueryGroup() as queries:
            self._start_offsets(queries)
            queries.wait_for(all)

    def advise(self, signal_config: Ranges = DEFAULT_SIGNAL_CONFIG) -> None:
        """Run both exports, and compute ticks and scaling recommendations from their finalized rows."""
        folder, names = self._folder, self._names
        with QueryGroup() as queries:
            self._start_metrics(queries)
            self._start_offsets(queries)
            if self._drain:
                queries.wait_for(all)
            counters = [
                self._follow(f"{folder.metric_samples}/{job}", schemas.SAMPLES_SCHEMA)
                for job in (PRODUCER, CONSUMER)
            ]
            lag = telemetry.lag_samples(
                self._follow(folder.partition_offsets, schemas.OFFSETS_SCHEMA),
                self._service,
                names,
            )
            settings = (
                self._inputs.policy,
                names,
                signal_config,
                partial(telemetry.with_replica_samples, names=names),
            )
            runner = self._runner.child("advice")
            queries.add(
                write_recommendations_from_samples(
                    [*counters, lag], folder.advised_ticks, runner, *settings
                )
            )
            queries.wait_for(all if self._drain else any)

    def _start_metrics(self, queries: QueryGroup) -> None:
        output_path = self._folder.metric_samples
        settings = (self._service, self._sample_seconds, self._names)
        attempts, deliveries = map(self._inputs.stream, ("send_attempts", "deliveries"))
        producer_runner, consumer_runner = map(self._runner.child, (PRODUCER, CONSUMER))
        queries.add(
            telemetry.export_producer_metrics(
                attempts, output_path, producer_runner, *settings
            )
        )
        queries.add(
            telemetry.export_consumer_metrics(
                deliveries, self._inputs.log, output_path, consumer_runner, *settings
            )
        )

    def _start_offsets(self, queries: QueryGroup) -> None:
        streams = (self._inputs.all_messages(), self._inputs.stream("deliveries"))
        output_path = self._folder.partition_offsets
        runner = self._runner.child("offsets")
        settings = (self._names.lag_group, self._names.lag_topic, self._sample_seconds)
        queries.add(telemetry.export_offsets(*streams, output_path, runner, *settings))

    def _follow(self, table_path: str, schema: str) -> DataFrame:
        folders.make_folder(self._inputs.spark, finalized_rows_path(table_path))
        return folders.stream_folder(
            self._inputs.spark, finalized_rows_path(table_path), schema
        )
