"""Tests for deriving metric samples, offsets, ticks and scaling recommendations from the pipeline's own traffic."""

from datetime import datetime, timezone

from pyspark.sql.functions import col

from eventlens import schemas
from eventlens.jobs.layout import DataFolder
from eventlens.operators import offsets, signals
from eventlens.plans.scaling import samples_to_advice_job
from eventlens.policy import DEPLOYED_POLICY
from eventlens.sources.folders import read_output
from eventlens.sources.tables import read_table, table_log
from eventlens.streaming import scaling, telemetry
from eventlens.streaming.replay import Replay, run_to_completion
from tests import plain
from tests.builders import (
    Inbox,
    timestamp_at,
    make_event_payload,
    forget_last_commit,
    collect_rows,
    run,
)
from tests.comparison import assert_same_rows
from tests.test_plain_loops import REFERENCE_QUERIES


def _make_replay(
    spark, tables_dir: str, table_name: str, time_column: str, *boundary_seconds: float
) -> Replay:
    return Replay(
        read_table(spark, tables_dir, table_name),
        time_column,
        [int(timestamp_at(second).timestamp() * 1e6) for second in boundary_seconds],
    )


def _restart_after_lost_commit(start_query):
    """Wrap ``start_query`` to simulate a crash by discarding the first batch's commit."""
    pending_faults = [forget_last_commit]

    def run_with_fault_injection(*args):
        query = start_query(*args)
        query.awaitTermination()
        if pending_faults:
            pending_faults.pop()(args[-1])
        return query

    return run_with_fault_injection


def test_streaming_recommendations_match_batch_across_restarts_gaps_and_crash(
    spark, awkward_tables
):
    def start_query(samples_df, output, runner):
        return scaling.write_recommendations_from_samples(
            [samples_df], output, runner, DEPLOYED_POLICY
        )

    samples_replay = _make_replay(
        spark, awkward_tables, "metric_samples", "sampled_at", 400, 10_510
    )
    recommendations_df = run_to_completion(
        _restart_after_lost_commit(start_query),
        scaling.RECOMMENDATIONS_SCHEMA,
        samples_replay,
    )
    assert_same_rows(
        collect_rows(recommendations_df),
        collect_rows(samples_to_advice_job(spark, awkward_tables)),
    )


def test_counters_recover_after_restarts_and_crash(spark, awkward_tables):
    deliveries_replay = _make_replay(
        spark, awkward_tables, "deliveries", "received_at", 0, 2_001
    )
    start_query = _restart_after_lost_commit(telemetry.export_consumer_metrics)
    samples_df = run_to_completion(
        start_query,
        schemas.SAMPLES_SCHEMA,
        deliveries_replay,
        table_log(awkward_tables),
    )
    expected = [
        row
        for row in REFERENCE_QUERIES["metrics_export_job"](plain.Tables(awkward_tables))
        if "process" in row[1]
    ]
    consumer_samples_df = samples_df.where("label_map.job = 'consumer'")
    assert_same_rows(
        collect_rows(
            consumer_samples_df,
            "pod",
            "metric_name",
            "label_map.le",
            "sampled_at",
            "sample_value",
        ),
        expected,
    )


def test_offsets_recover_when_one_stream_runs_ahead(spark, awkward_tables):
    messages_replay = _make_replay(
        spark, awkward_tables, "event_log", "appended_at", 1_000, 1_500
    )
    deliveries_replay = _make_replay(
        spark, awkward_tables, "deliveries", "received_at", 0, 3_000
    )
    offsets_df = run_to_completion(
        _restart_after_lost_commit(telemetry.export_offsets),
        schemas.OFFSETS_SCHEMA,
        messages_replay,
        deliveries_replay,
    )
    expected = [
        row[:-1]
        for row in REFERENCE_QUERIES["consumer_offsets_job"](
            plain.Tables(awkward_tables)
        )
    ]
    assert_same_rows(collect_rows(offsets_df), expected)


def test_recommends_scale_up_for_lagging_consumers(spark, tmp_path, output):
    """The producer sends four events per second, while two consumers each receive one per second."""
    tables_dir = tmp_path / "tables"
    data_folder = DataFolder(output)
    for table_name, rows in {
        "send_attempts": [
            ("producer", timestamp_at(n / 4), None) for n in range(2_400)
        ],
        "event_log": [
            (0, n, timestamp_at(n / 4), make_event_payload(n / 4)) for n in range(2_400)
        ],
        "deliveries": [
            (0, n, f"consumer-{n % 2}", timestamp_at(n / 2)) for n in range(1_200)
        ],
    }.items():
        Inbox(
            spark,
            tables_dir / f"{table_name}.parquet",
            schemas.TABLE_SCHEMAS[table_name],
        ).add(rows)
    settings = dict(
        tables=tables_dir,
        data_dir=output,
        service="checkout",
        metric_lag_group="writers",
    )
    for command in ("export-offsets", "export-metrics", "log-to-advice"):
        assert run(command, "--drain", **settings) == 0

    recommendations_df = read_output(
        spark, data_folder.advised_ticks, scaling.RECOMMENDATIONS_SCHEMA
    )
    five_minute_tick_df = recommendations_df.where(
        col("tick_at") == timestamp_at(300)
    ).drop("risk_score", "action", "desired_replicas")
    assert_same_rows(
        collect_rows(five_minute_tick_df),
        [("checkout", timestamp_at(300), 600.0, 5000.0, 4.0, 2.0, 2)],
    )
    assert set(
        collect_rows(
            recommendations_df.where("action IN ('up', 'down')"), "desired_replicas"
        )
    ) == {(3,)}
    lag_df = offsets.consumer_lag(
        read_output(spark, data_folder.partition_offsets, schemas.OFFSETS_SCHEMA)
    )
    assert ("writers", timestamp_at(300), 600) in collect_rows(
        lag_df, "consumer_group", "polled_at", "total_lag"
    )
    delay_df = signals.p95_delay(
        read_output(spark, data_folder.metric_samples, schemas.SAMPLES_SCHEMA)
    )
    assert ("checkout", timestamp_at(300), 5000.0) in collect_rows(delay_df)


def test_consumer_lag_and_counter_are_derived_from_delivery_records(
    spark, tmp_path, output
):
    log = Inbox(spark, tmp_path / "event_log.parquet", schemas.LOG_SCHEMA)
    data_folder = DataFolder(output)
    Inbox(spark, tmp_path / "send_attempts.parquet", schemas.SEND_ATTEMPTS_SCHEMA)
    now = datetime.now(timezone.utc)
    log.add((0, offset, now, make_event_payload()) for offset in range(3))
    settings = dict(
        store=tmp_path / "store",
        deliveries=tmp_path / "deliveries.parquet",
        data_dir=output,
    )
    run("consume", "--from-start", "--drain", log=log.path, **settings)
    log.add((0, offset, now, make_event_payload()) for offset in range(3, 5))
    for command in ("export-offsets", "export-metrics"):
        run(command, "--drain", tables=tmp_path, data_dir=output)

    lag_df = offsets.consumer_lag(
        read_output(spark, data_folder.partition_offsets, schemas.OFFSETS_SCHEMA)
    )
    assert max(collect_rows(lag_df, "polled_at", "total_lag"))[1] == 2
    samples_df = read_output(spark, data_folder.metric_samples, schemas.SAMPLES_SCHEMA)
    assert ("store-writers", "events_processed_total", 3.0) in collect_rows(
        samples_df, "pod", "metric_name", "sample_value"
    )
