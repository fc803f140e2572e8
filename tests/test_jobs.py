"""End-to-end tests that run the jobs on files through the CLI. All inputs, including malformed ones, are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from eventlens import schemas
from eventlens.jobs import consuming, maintenance, publishing
from eventlens.jobs.enrichment import run_enrichment
from eventlens.jobs.layout import DataFolder
from eventlens.jobs.monitoring import MONITORS
from eventlens.plans.registry import get_named_queries
from eventlens.sources.documents import FolderStore
from eventlens.sources.folders import read_output
from eventlens.sources.log import FolderLog
from eventlens.streaming import consumer, enrichment, scaling, totals
from tests.builders import (
    Inbox,
    timestamp_at,
    make_event_payload,
    forget_last_commit,
    make_df,
    iso_timestamp_at,
    make_lake_row,
    make_log_rows,
    collect_rows,
    run,
    sample,
    make_tick_row,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def folder(tmp_path) -> DataFolder:
    return DataFolder(str(tmp_path / "data"))


@pytest.fixture
def log(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "live", schemas.LOG_SCHEMA)


@pytest.fixture
def lake(spark, folder) -> Inbox:
    return Inbox(spark, Path(folder.lake), schemas.LAKE_SCHEMA)


@pytest.fixture
def store(tmp_path) -> FolderStore:
    return FolderStore(str(tmp_path / "store"))


@pytest.fixture
def catalog(tmp_path) -> Path:
    return _write(
        tmp_path / "catalog.json", '[\n{"product_id": "P1", "category": "Books"}\n]'
    )


def _write(file: Path, text: str) -> Path:
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(text, "utf-8")
    return file


def _write_requests(file: Path, bodies: dict[int, str]) -> None:
    requests = (
        {
            "request_id": request_id,
            "received_at": iso_timestamp_at(0),
            "request_body": body,
        }
        for request_id, body in bodies.items()
    )
    _write(file, "\n".join(map(json.dumps, requests)))


def _read_csv(path: str) -> list[dict]:
    return [
        row
        for file in Path(path).glob("*.csv")
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]


def test_enrichment_writes_three_sinks_without_duplicates_on_replay(
    spark, log, catalog, store, folder
):
    for payloads in (
        [make_event_payload(1.5), b"junk"],
        [make_event_payload(100, product_id="P2")],
    ):
        log.add(make_log_rows(*payloads))
        assert (
            run(
                "enrich",
                "--drain",
                log=log.path,
                catalog=catalog,
                store=store.path,
                data_dir=folder.root,
            )
            == 0
        )
        for name in ("lake", "documents", "window_counts"):
            forget_last_commit(folder.runner(f"enrichment/{name}", drain=True))
    expected = [
        make_lake_row("U1", "purchase", "P1", 1.5, 10, "Books"),
        (None,) * 6,
        make_lake_row("U1", "purchase", "P2", 100),
    ]
    assert_same_rows(
        collect_rows(read_output(spark, folder.lake, schemas.LAKE_SCHEMA)), expected
    )
    assert_same_rows(collect_rows(store.read(spark, schemas.LAKE_SCHEMA)), expected)
    assert collect_rows(
        read_output(spark, folder.window_counts, enrichment.WINDOW_COUNTS)
    ) == [({"start": timestamp_at(0), "end": timestamp_at(10)}, "purchase", "Books", 1)]


def test_streaming_enrichment_stops_when_a_sink_fails(spark, log, catalog, folder):
    class UnreachableStore:
        def append(self, documents, name):
            raise OSError("the store is down")

    with pytest.raises(Exception, match="the store is down"):
        run_enrichment(
            spark,
            FolderLog(log.add(make_log_rows(make_event_payload())).path),
            str(catalog),
            UnreachableStore(),
            folder,
        )
    assert not spark.streams.active


def test_reports_are_printed_and_overwritten(lake, folder, capsys):
    category = ' a,"b" '
    for price in (5, 7):
        lake.add([make_lake_row("U1", "purchase", "P1", 599, price, category)])
        assert run("reports", data_dir=folder.root) == 0
    assert {path.name: _read_csv(path) for path in Path(folder.reports).iterdir()} == {
        "event_counts": [{"event_type": "purchase", "count": "2"}],
        "revenue": [{"category": category, "total_revenue": "12.0"}],
        "time_analysis": [
            {
                "window_start": iso_timestamp_at(0),
                "window_end": iso_timestamp_at(600),
                "count": "2",
            }
        ],
    }
    assert "category_counts" in capsys.readouterr().out


@pytest.mark.parametrize("made", ["", "lake", "lake/_spark_metadata"])
def test_reports_fail_on_empty_lake_without_writing_output(spark, folder, capsys, made):
    Path(folder.root, made).mkdir(parents=True)
    assert run("reports", data_dir=folder.root) == 1
    assert "no data files" in capsys.readouterr().err
    assert not Path(folder.reports).exists()


def test_consumer_stores_or_quarantines_each_message_exactly_once(
    spark, log, store, folder, caplog
):
    options = dict(log=log.path, store=store.path, data_dir=folder.root, batch_bytes=1)
    log.add(make_log_rows(make_event_payload(price="2.5"), b"\xffjunk")).add(
        make_log_rows(make_event_payload(price="free"), first_offset=2)
    )
    run("consume", "--from-start", "--drain", **options)
    forget_last_commit(
        folder.runner(f"consumers/{consuming.DEFAULT_CONSUMER_GROUP}", drain=True)
    )
    log.add(make_log_rows(make_event_payload(price="2.5"), first_offset=3))
    run("consume", "--drain", **options)

    assert_same_rows(
        collect_rows(store.read(spark), "document_id", "price"),
        [("0:0", 2.5), ("0:3", 2.5)],
    )
    assert_same_rows(
        collect_rows(read_output(spark, folder.quarantine, consumer.REJECTS_SCHEMA)),
        [
            (0, 1, "bad_json", b"\xffjunk"),
            (0, 2, "bad_price", make_event_payload(price="free")),
        ],
    )
    assert (
        collect_rows(
            read_output(spark, folder.consumer_metrics, consumer.BATCH_METRICS_SCHEMA),
            "processed",
        )
        == [(1,)] * 3
    )
    assert "1 processed" in caplog.text

    run("totals", "--drain", store=store.path, data_dir=folder.root)
    assert collect_rows(read_output(spark, folder.totals, totals.TOTALS_SCHEMA)) == [
        (2, 2, 5.0)
    ]


def test_tail_starts_at_latest_offset_then_resumes_from_checkpoint(
    spark, log, folder, output
):
    for offset, payload in enumerate([b"before", b"first", b"while stopped"]):
        log.add(make_log_rows(payload, first_offset=offset))
        run("tail", "--drain", log=log.path, output=output, data_dir=folder.root)
    decoded = collect_rows(
        read_output(spark, output, consuming.DECODED_SCHEMA), "payload_text"
    )
    assert_same_rows(decoded, [("first",), ("while stopped",)])


def test_upload_publishes_valid_arrays_and_records_rejected_files(
    spark, tmp_path, folder
):
    file_contents = {
        "a b/é.json": '[\n {"x": null},\n "text"\n]',
        "cut.json": "[{}, {",
        "lone.json": "{}",
        "empty.json": "",
    }
    for name, text in file_contents.items():
        _write(tmp_path / "files" / name, text)
    run("upload", files=tmp_path / "files", log=folder.log, data_dir=folder.root)
    assert_same_rows(
        collect_rows(FolderLog(folder.log).read(spark), "payload"),
        [(b'{"x":null}',), (b'"text"',)],
    )
    rejected_files = collect_rows(
        read_output(spark, folder.refused_files, publishing.REJECTED_FILES_SCHEMA)
    )
    assert {Path(path).name: status for path, status in rejected_files} == {
        "cut.json": "bad_json",
        "lone.json": "not_array",
        "empty.json": "bad_json",
    }


def test_pushed_requests_are_forwarded_exactly_once_after_crash(
    spark, tmp_path, folder
):
    for name, bodies in (("first", {1: '{\n"a": 1}', 2: "a=1"}), ("second", {3: "[]"})):
        _write_requests(tmp_path / "landing" / name, bodies)
        run(
            "push",
            "--drain",
            landing=tmp_path / "landing",
            log=folder.log,
            data_dir=folder.root,
        )
        forget_last_commit(folder.runner("push", drain=True))
    assert_same_rows(
        collect_rows(FolderLog(folder.log).read(spark), "payload"),
        [(b'{"a": 1}',), (b"[]",)],
    )
    outcomes = collect_rows(
        read_output(spark, folder.request_outcomes, publishing.OUTCOMES_SCHEMA),
        "request_id",
        "outcome",
    )
    assert_same_rows(outcomes, [(1, "forwarded"), (2, "bad_json"), (3, "forwarded")])


def test_publish_reports_sent_and_oversized_messages(
    spark, lake, folder, output, capsys
):
    events = [
        make_lake_row("U1", "purchase", "P1", 0),
        make_lake_row("U" * 200, "purchase", "P1", 0),
        (None,) * 6,
    ]
    run("publish", lake=lake.add(events).path, log=folder.log)
    assert "sent 3, failed 0" in capsys.readouterr().out
    run(
        "publish",
        lake=lake.path,
        log=output,
        max_message_bytes=200,
        data_dir=folder.root,
    )
    assert "sent 2, failed 1" in capsys.readouterr().out
    assert FolderLog(output).read(spark).count() == 2
    assert collect_rows(read_output(spark, folder.oversized, "payload BINARY")) == [
        (make_event_payload(user_id="U" * 200),)
    ]


def test_oversized_element_is_retained_and_not_reported_as_published(spark, folder):
    files = make_df(
        spark,
        schemas.UPLOADS_SCHEMA,
        [("f.json", timestamp_at(0), json.dumps([1, "x" * 20]))],
    )
    published = publishing.publish_files(
        files, FolderLog(folder.log, max_message_bytes=10), folder
    )
    assert collect_rows(published) == [("f.json", 0, "1")]
    oversized = read_output(
        spark, folder.oversized, "file_path STRING, element_index INT, payload BINARY"
    )
    assert collect_rows(oversized) == [("f.json", 1, json.dumps("x" * 20).encode())]


def test_sources_to_revenue_rerun_ingests_only_new_data(tmp_path, log, catalog, folder):
    files = tmp_path / "files"
    landing = tmp_path / "landing"
    log.add(make_log_rows(make_event_payload(price=1)))
    _write_requests(landing / "first", {1: make_event_payload(price=20).decode()})
    for name, purchases, revenue in (("first", "3", "321.0"), ("second", "4", "621.0")):
        _write(files / f"{name}.json", f"[{make_event_payload(price=300).decode()}]")
        run(
            "sources-to-revenue",
            log=log.path,
            files=files,
            landing=landing,
            catalog=catalog,
            data_dir=folder.root,
        )
        assert _read_csv(f"{folder.reports}/category_summary") == [
            {
                "category": "Books",
                "event_count": purchases,
                "purchases": purchases,
                "total_revenue": revenue,
            }
        ]


def test_advise_uses_policy_from_cli(spark, tmp_path, folder):
    ticks = Inbox(spark, tmp_path / "ticks", schemas.TICKS_SCHEMA).add(
        [make_tick_row(0, lag=100.0), make_tick_row(30, lag=100.0)]
    )
    run(
        "advise",
        "--drain",
        ticks=ticks.path,
        data_dir=folder.root,
        lag_target=10,
        up_confirm=1,
        up_step=4,
    )
    recommendations = collect_rows(
        read_output(spark, folder.advice, scaling.RECOMMENDATIONS_SCHEMA),
        "action",
        "desired_replicas",
    )
    assert_same_rows(recommendations, [("up", 5), ("cooldown", 1)])


def test_signals_use_metric_names_from_cli(spark, tmp_path, output):
    rows = [
        sample(second, 70.0, "backlog", consumergroup="writers", topic="shop-events")
        for second in (0, 60)
    ]
    samples = Inbox(spark, tmp_path / "samples", schemas.SAMPLES_SCHEMA).add(rows)
    metric_options = dict(metric_lag="backlog", metric_lag_group="writers")
    run(
        "samples-to-advice",
        samples=samples.path,
        output=output,
        tick_seconds=60,
        **metric_options,
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(output), "tick_at", "consumer_lag"),
        [(timestamp_at(0), 70.0), (timestamp_at(60), 70.0)],
    )


def test_advise_from_samples_uses_quantile_and_lookback_from_cli(
    spark, tmp_path, folder
):
    buckets = [
        sample(n, n, "processing_delay_ms_bucket", le=le)
        for n in (0, 30, 60)
        for le in ("80", "+Inf")
    ]
    samples = Inbox(spark, tmp_path / "samples", schemas.SAMPLES_SCHEMA).add(
        [*buckets, sample(0, 4.0, "deployment_replicas")]
    )
    run(
        "advise-from-samples",
        "--drain",
        samples=samples.path,
        data_dir=folder.root,
        quantile=0.5,
        gauge_seconds=30,
    )
    ticks = collect_rows(
        read_output(spark, folder.advised_ticks, scaling.RECOMMENDATIONS_SCHEMA),
        "tick_at",
        "p95_delay_ms",
        "replicas",
    )
    assert_same_rows(
        ticks,
        [
            (timestamp_at(0), 0.0, 4),
            (timestamp_at(30), 40.0, 4),
            (timestamp_at(60), 40.0, 1),
        ],
    )


def test_compaction_merges_files_limits_rows_per_file_and_can_be_rerun(
    spark, lake, output
):
    rows = [
        make_lake_row("", "purchase", "P1", second)
        for second in (0, 0, 0.000001, 2, 3, -1, None)
    ]
    for row in rows:
        lake.add([row])
    run("compact", lake=lake.path, output=output)
    assert len(list(Path(output).rglob("*.parquet"))) == 3
    compacted = maintenance.compact_lake(spark, lake.path, output, rows_per_file=2)
    assert len(list(Path(output, "event_date=2026-03-01").glob("*.parquet"))) == 3
    assert_same_rows(collect_rows(compacted.drop("event_date")), rows)
    assert len(list(Path(lake.path).iterdir())) == len(rows)


def test_reports_prune_date_partitions_of_compacted_lake(lake, folder, output):
    lake.add(
        make_lake_row("U1", "purchase", "P1", second, price)
        for second, price in ((-1, 1), (0, 20), (86399, 300))
    )
    date_args = ("--days", "2026-03-01", "2026-03-01")
    assert run("reports", *date_args, data_dir=folder.root) == 1
    run("compact", lake=lake.path, output=output)
    next(Path(output, "event_date=2026-02-28").glob("*.parquet")).write_text(
        "unreadable"
    )
    assert run("reports", *date_args, lake=output, data_dir=folder.root) == 0
    assert _read_csv(f"{folder.reports}/revenue") == [
        {"category": "", "total_revenue": "320.0"}
    ]


@pytest.mark.parametrize("place", ["lake", "lake/inside", "lake/..", "./lake/"])
def test_rewrite_jobs_reject_output_path_overlapping_source(
    lake, catalog, folder, place
):
    lake.add([make_lake_row("U1", "purchase", "P1", 0)])
    assert run("compact", lake=lake.path, output=folder.path(place)) == 1
    assert (
        run("recategorize", lake=lake.path, catalog=catalog, output=folder.path(place))
        == 1
    )
    assert run("deduplicate", store=lake.path, target=folder.path(place)) == 1
    assert run("quarantine", log=lake.path, output=folder.path(place)) == 1
    assert [file.name for file in Path(lake.path).iterdir()] == ["1.parquet"]


def test_jobs_do_not_overwrite_unrelated_files(lake, catalog, output):
    lake.add([make_lake_row("U1", "purchase", "P1", 0)])
    notes = _write(Path(output, "notes.txt"), "keep me")
    assert run("compact", lake=lake.path, output=output) == 1
    assert run("backfill", lake=lake.path, output=output) == 1
    assert run("recategorize", lake=lake.path, catalog=catalog, output=output) == 1
    assert list(Path(output).iterdir()) == [notes]


def test_jobs_do_not_overwrite_tables_written_by_other_jobs(
    spark, lake, folder, output
):
    lake.add([make_lake_row("U1", "purchase", "P1", 0)])
    spark.range(3).write.parquet(output)
    run("reports", data_dir=folder.root)
    for other_table in (output, f"{folder.reports}/revenue"):
        assert run("compact", lake=lake.path, output=other_table) == 1
    assert spark.read.parquet(output).count() == 3


def test_local_data_dir_on_cluster_requires_explicit_file_uri(
    spark, lake, folder, monkeypatch, capsys
):
    lake.add([make_lake_row("U1", "purchase", "P1", 0)])
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert run("reports", data_dir=folder.root) == 1
    assert "local to each machine" in capsys.readouterr().err
    assert run("reports", data_dir=f"file://{folder.root}") == 0


def test_recategorize_updates_categories_and_preserves_unmatched_rows(
    spark, lake, catalog, output
):
    unmatched_row = make_lake_row("U1", "purchase", "P2", 0, 1, "Kept")
    lake.add([make_lake_row("U1", "purchase", "P1", 0, 1, "Old"), unmatched_row])
    run("recategorize", lake=lake.path, catalog=catalog, output=output)
    assert_same_rows(
        collect_rows(spark.read.parquet(output)),
        [make_lake_row("U1", "purchase", "P1", 0, 1, "Books"), unmatched_row],
    )


def test_backfill_corrects_stored_counts(spark, lake, output):
    for second in (1, 2):
        run(
            "backfill",
            lake=lake.add([make_lake_row("U1", None, "P1", second)]).path,
            output=output,
        )
    assert collect_rows(
        read_output(spark, output, maintenance.WINDOW_COUNTS_SCHEMA)
    ) == [(timestamp_at(0), timestamp_at(10), None, None, 2)]


def test_deduplicate_writes_new_collection(spark, store, output):
    documents = [
        ("b", "U1", None, "", "t", 1.5),
        ("B", "U1", None, "", "t", 1.5),
        ("c", "U1", None, None, "t", 1.5),
    ]
    store.append(make_df(spark, schemas.DOCUMENTS_SCHEMA, documents), "all")
    run("deduplicate", store=store.path, target=output)
    assert_same_rows(collect_rows(FolderStore(output).read(spark)), documents[1:])
    assert_same_rows(collect_rows(store.read(spark)), documents)


@pytest.mark.parametrize("name", MONITORS)
def test_every_monitor_populates_its_table(spark, data_dir, folder, name):
    run("monitor", name, "--drain", tables=data_dir / "sf0.001", data_dir=folder.root)
    assert spark.read.parquet(folder.path(name), recursiveFileLookup=True).count() > 0


def test_table_commands_write_their_results(spark, data_dir, folder):
    tables = data_dir / "sf0.001"
    runs = tables / "experiment_runs.parquet"
    ticks = tables / "scaler_ticks.parquet"
    run("query", "store_totals", tables=tables, output=folder.path("query"))
    run("quarantine", log=tables / "event_log.parquet", output=folder.path("rejects"))
    run(
        "samples-to-advice",
        samples=tables / "metric_samples.parquet",
        output=folder.path("advice"),
    )
    run("experiment-results", runs=runs, ticks=ticks, output=folder.path("results"))
    run("applied-scaling", runs=runs, ticks=ticks, output=folder.path("applied"))
    run(
        "baseline-advice",
        samples=tables / "metric_samples.parquet",
        output=folder.path("baseline"),
        min_replicas=15,
    )
    assert all(
        spark.read.parquet(folder.path(name)).count()
        for name in ("query", "rejects", "advice", "applied")
    )
    assert set(
        collect_rows(spark.read.parquet(folder.path("baseline")), "recommended")
    ) == {(15,)}
    assert "recovery_seconds" in _read_csv(folder.path("results"))[0]


def test_queries_are_listed_with_descriptions(capsys):
    assert run("queries") == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(get_named_queries()) and all(
        line.endswith(".") for line in lines
    )
