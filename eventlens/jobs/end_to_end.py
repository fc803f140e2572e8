"""End-to-end pipeline that ingests three sources into one log, loads the lake and builds the revenue report."""

from pyspark.sql import DataFrame

from eventlens import schemas
from eventlens.jobs import publishing
from eventlens.jobs.layout import DataFolder
from eventlens.operators.events import to_lake_events
from eventlens.operators.reports import category_summary
from eventlens.session import materialize
from eventlens.sources import folders
from eventlens.sources.log import FolderLog
from eventlens.sources.reports import write_reports
from eventlens.streaming.enrichment import write_lake
from eventlens.streaming.runner import QueryGroup


def run_sources_to_revenue(
    live_messages: DataFrame,
    files: DataFrame,
    requests: DataFrame,
    catalog: DataFrame,
    folder: DataFolder,
) -> DataFrame:
    """Drain three streams into the log, load the log into the lake, then write and return revenue by category.

    Every stage has its own checkpoint, so reruns process only new data and never double-count.
    """
    spark = live_messages.sparkSession
    log = FolderLog(folder.log)
    runner = folder.runner("sources_to_revenue", drain=True)
    folders.make_folder(spark, folder.log)
    with QueryGroup() as queries:
        queries.add(publishing.relay_messages(live_messages, log, runner.child("live")))
        queries.add(publishing.ingest_files(files, log, folder, runner.child("files")))
        queries.add(
            publishing.ingest_pushed(
                requests, log, folder.request_outcomes, runner.child("requests")
            )
        )
        queries.wait_for(all)
    write_lake(
        to_lake_events(log.stream(spark), catalog), folder.lake, runner.child("lake")
    ).awaitTermination()
    report = materialize(
        category_summary(folders.read_output(spark, folder.lake, schemas.LAKE_SCHEMA))
    )
    write_reports({"category_summary": report}, folder.reports)
    return report
