"""The main streaming job, which reads the log and writes to the lake, the document store and the window counts."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlens.jobs.layout import DataFolder
from eventlens.operators.events import to_lake_events
from eventlens.sources.catalog import read_catalog
from eventlens.sources.documents import DocumentStore
from eventlens.sources.lake import stream_lake
from eventlens.sources.log import EventLog
from eventlens.streaming.enrichment import (
    write_documents,
    write_lake,
    write_window_counts,
)
from eventlens.streaming.runner import QueryGroup


def run_enrichment(
    spark: SparkSession,
    log: EventLog,
    catalog_path: str,
    store: DocumentStore,
    folder: DataFolder,
    drain: bool = False,
    window_duration: str = "10 seconds",
    watermark_delay: str = "1 minute",
) -> None:
    """Parse and enrich log messages, and write to the three sinks until any query stops (or all, with ``drain``).

    The document store and window count queries stream from the lake's commits, so the log is read and parsed once
    rather than three times. Each query resumes from its own checkpoint.

    The log's rate limit does not split a backlog in event-time order. The lake therefore catches up first in bounded
    micro-batches, and only then does the window count query start and read the whole backlog in one batch. After
    that, each micro-batch reads all available data.
    """
    runner = folder.runner("enrichment", drain)
    catalog = read_catalog(spark, catalog_path)

    def start_lake_query(source: EventLog, until_drained: bool) -> StreamingQuery:
        enriched = to_lake_events(source.stream(spark), catalog)
        return write_lake(
            enriched, folder.lake, folder.runner("enrichment/lake", until_drained)
        )

    start_lake_query(log, until_drained=True).awaitTermination()
    with QueryGroup() as queries:
        if not drain:
            queries.add(
                start_lake_query(log.without_intake_limit(), until_drained=False)
            )
        events = stream_lake(spark, folder.lake)
        queries.add(write_documents(events, store, runner.child("documents")))
        queries.add(
            write_window_counts(
                events,
                folder.window_counts,
                runner.child("window_counts"),
                window_duration,
                watermark_delay,
            )
        )
        queries.wait_for(all if drain else any)
