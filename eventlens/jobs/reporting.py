"""Reporting jobs for the data lake, the document store and load tests."""

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlens.jobs.layout import DataFolder
from eventlens.operators import reports
from eventlens.operators.events import normalize_types
from eventlens.operators.experiments import experiment_summary
from eventlens.session import materialize
from eventlens.sources.documents import DocumentStore, FolderStore
from eventlens.sources.lake import read_days, read_lake
from eventlens.sources.reports import preview_reports, write_csv, write_reports
from eventlens.streaming import totals

CSV_REPORTS = ("event_counts", "revenue", "time_analysis")


def run_reports(
    spark: SparkSession,
    lake_path: str,
    output_path: str,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Print all four reports, overwrite the CSV output of ``CSV_REPORTS``, and return all four in one DataFrame.

    The lake is scanned once. For a compacted lake, ``date_range`` optionally sets the first and last day to include.
    """
    events = (
        read_days(spark, lake_path, *date_range)
        if date_range
        else read_lake(spark, lake_path)
    )
    stacked = materialize(reports.stacked_reports(normalize_types(events)))
    reports_by_name = reports.unstack_reports(stacked)
    preview_reports(reports_by_name)
    write_reports({name: reports_by_name[name] for name in CSV_REPORTS}, output_path)
    return stacked


def run_totals(
    spark: SparkSession, store: DocumentStore, folder: DataFolder, drain: bool = False
) -> None:
    """Publish the store's totals every five seconds.

    A folder store is aggregated incrementally. A database cannot stream its history, so each refresh is a full recompute.
    """
    if isinstance(store, FolderStore):
        totals.start_running_totals(
            store.stream(spark), folder.totals, folder.runner("totals", drain)
        ).awaitTermination()
        return
    while True:
        totals.publish_totals(reports.store_totals(store.read(spark)), folder.totals)
        if drain:
            return
        time.sleep(totals.REFRESH_SECONDS)


def run_experiment_results(
    runs: DataFrame, ticks: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite the CSV folder ``output_path`` with the load test results, and return them."""
    results = materialize(experiment_summary(runs, ticks))
    write_csv(results, output_path, "experiment_results")
    return results
