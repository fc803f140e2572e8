"""Test that splitting a backlog into files or batches loses no rows and that late-arriving rows are retained."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventlens import schemas
from eventlens.plans.registry import get_equivalent_sql, get_named_queries
from eventlens.policy import DEFAULT_POLICY
from eventlens.sources.folders import read_output
from eventlens.streaming import log_health, scaling, shoppers
from eventlens.streaming.horizon import finalized_rows_path, late_rows_path
from tests.builders import (
    Inbox,
    timestamp_at,
    forget_last_commit,
    make_log_rows,
    collect_rows,
    run,
    make_tick_row,
)
from tests.comparison import assert_matches_sql, assert_same_rows, connect

# Maps each time-based command to its output table, its schema and the named query whose SQL gives the expected rows.
COMMANDS = {
    "advise": ("advice", scaling.RECOMMENDATIONS_SCHEMA, "scaling_advice_job"),
    "gauge_snapshot": ("gauge_snapshot", scaling.GAUGES_SCHEMA, "health_gauges"),
    "sla_alerts": ("sla_alerts", scaling.ALERTS_SCHEMA, "stream_sla_alerts"),
    "log_rate": ("log_rate", log_health.LOG_RATES_SCHEMA, "stream_log_rate"),
    "delay_metrics": (
        "delay_metrics",
        log_health.DELAY_METRICS_SCHEMA,
        "stream_delay_metrics",
    ),
    "overdue": ("overdue", log_health.OVERDUE_SCHEMA, "stream_overdue_messages"),
    "series_minutes": (
        "series_minutes",
        log_health.SERIES_MINUTES_SCHEMA,
        "stream_series_downsample",
    ),
    "cleaned_log": ("cleaned_log", schemas.LOG_SCHEMA, "stream_drop_resends"),
    "abandoned_carts": (
        "abandoned_carts",
        shoppers.ABANDONED_CARTS_SCHEMA,
        "stream_cart_abandonment",
    ),
}


@pytest.fixture(scope="module")
def interleaved(awkward_tables, tmp_path_factory) -> Path:
    """Split each table round-robin into four files so that every file spans its full time range."""
    folder = tmp_path_factory.mktemp("interleaved")
    for file in Path(awkward_tables).iterdir():
        table = pq.read_table(file)
        (folder / file.name).mkdir()
        for part in range(4):
            pq.write_table(
                table.take(list(range(part, len(table), 4))),
                folder / file.name / f"{part}.parquet",
            )
    return folder


@pytest.mark.parametrize("name", COMMANDS)
def test_interleaved_files_produce_complete_results_at_minimum_batch_size(
    spark, interleaved, output, name
):
    if name == "advise":
        run(
            "advise",
            "--drain",
            ticks=interleaved / "scaler_ticks.parquet",
            data_dir=output,
        )
    else:
        run(
            "monitor",
            name,
            "--drain",
            tables=interleaved,
            data_dir=output,
            batch_bytes=1,
        )
    table, schema, query = COMMANDS[name]
    sql = get_equivalent_sql(get_named_queries()[query])
    with connect(str(interleaved)) as connection:
        columns = connection.sql(sql).columns
    assert_matches_sql(
        read_output(spark, f"{output}/{table}", schema).select(*columns),
        sql,
        str(interleaved),
    )
    assert not Path(late_rows_path(f"{output}/{table}")).exists()


def test_reads_file_with_old_modification_time(spark, tmp_path, runner, output):
    log = Inbox(spark, tmp_path / "log", schemas.LOG_SCHEMA).add(make_log_rows(b"new"))
    runner.append_parquet(log.stream, output).awaitTermination()
    log.add(make_log_rows(b"restored", first_offset=1))
    os.utime(Path(log.path, "2.parquet"), (time.time() - 30 * 86400,) * 2)
    runner.append_parquet(log.stream, output).awaitTermination()
    assert_same_rows(
        collect_rows(spark.read.parquet(output), "payload"), [(b"new",), (b"restored",)]
    )


def test_late_tick_goes_to_late_rows_and_duplicate_is_dropped(
    spark, tmp_path, runner, output
):
    ticks = Inbox(spark, tmp_path / "ticks", schemas.TICKS_SCHEMA)
    for batch in (
        [make_tick_row(0), make_tick_row(60)],
        [
            make_tick_row(30),
            make_tick_row(60),
            make_tick_row(90),
            make_tick_row(0, service="other"),
        ],
    ):
        ticks.add(batch)
        scaling.write_recommendations(
            ticks.stream, output, runner, str(tmp_path / "gauges"), DEFAULT_POLICY
        ).awaitTermination()
    assert read_output(spark, output, scaling.RECOMMENDATIONS_SCHEMA).count() == 4
    assert collect_rows(
        read_output(spark, late_rows_path(output), schemas.TICKS_SCHEMA)
    ) == [make_tick_row(30)]


def test_finalized_windows_are_immutable_and_late_rows_are_stored_separately(
    spark, tmp_path, runner, output
):
    def snapshot_finalized_files() -> set:
        return {
            (file, file.stat().st_mtime_ns)
            for file in Path(finalized_rows_path(output)).rglob("*.parquet")
        }

    log = Inbox(spark, tmp_path / "log", schemas.LOG_SCHEMA).add(
        (0, second, timestamp_at(second), b"") for second in (0, 300)
    )
    log_health.log_rate(log.stream, output, runner).awaitTermination()
    initial_files = snapshot_finalized_files()
    forget_last_commit(runner)
    log.add((0, second, timestamp_at(second), b"") for second in (1, 250, 900))
    log_health.log_rate(log.stream, output, runner).awaitTermination()
    assert initial_files and initial_files < snapshot_finalized_files()
    counts = collect_rows(
        read_output(spark, output, log_health.LOG_RATES_SCHEMA),
        "window_end",
        "message_count",
    )
    assert len(dict(counts)) == len(counts) and sum(dict(counts).values()) == 4 * 12
    assert collect_rows(
        read_output(spark, late_rows_path(output), schemas.LOG_SCHEMA), "log_offset"
    ) == [(1,)]
