"""Tests for logs, document stores, catalogs and keyed tables. Hosts and URIs are fake; no connections are made."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from eventlens import schemas, session
from eventlens.sources import folders
from eventlens.sources.catalog import read_catalog, write_catalog
from eventlens.sources.documents import FolderStore, open_store
from eventlens.sources.keyed_table import KeyedTable
from eventlens.sources.log import FolderLog, from_kafka, open_log
from tests.builders import timestamp_at, make_df, collect_rows
from tests.comparison import assert_same_rows

CATALOG_ENTRIES = [
    ("P1", "Books"),
    ("P1", "Books"),
    ("P2", ' a,"b"\n]'),
    ("P3", ""),
    ("é", None),
    (None, None),
]
COUNTS_SCHEMA = "day INT, name STRING, total BIGINT"


@pytest.mark.parametrize("entries_per_file", [100, 2])
def test_catalog_round_trips_through_json_arrays(spark, output, entries_per_file):
    write_catalog(
        make_df(spark, schemas.CATALOG_SCHEMA, CATALOG_ENTRIES),
        output,
        entries_per_file,
    )
    arrays = [
        json.loads(file.read_text("utf-8")) for file in Path(output).rglob("part-*")
    ]
    assert (len(arrays) == 1) == (len(CATALOG_ENTRIES) <= entries_per_file)
    assert_same_rows(
        [entry.values() for array in arrays for entry in array], CATALOG_ENTRIES
    )
    assert_same_rows(collect_rows(read_catalog(spark, output)), CATALOG_ENTRIES)


def test_read_catalog_ignores_brackets_blank_lines_and_unknown_fields(spark, tmp_path):
    catalog_path = tmp_path / "catalog.json"
    catalog_path.write_text(
        '[\n  {"product_id": "P1", "category": "Books", "note": 1},\n\n  {"product_id": "P2"}\n]\n'
    )
    assert collect_rows(read_catalog(spark, str(catalog_path))) == [
        ("P1", "Books"),
        ("P2", None),
    ]


def test_folder_log_append_preserves_payloads_and_is_idempotent(spark, output):
    payloads = [(b"two\nlines",), (b"\xff",), (b"",), (None,)]
    log = FolderLog(output)
    messages_df = make_df(spark, "payload BINARY", payloads).repartition(2)
    assert [log.append(messages_df, name) for name in ("first", "first", "second")] == [
        True,
        False,
        True,
    ]
    assert_same_rows(collect_rows(log.read(spark), "payload"), payloads * 2)
    assert len(set(collect_rows(log.read(spark), "log_partition", "log_offset"))) == 8


def test_failed_append_leaves_no_segment_and_can_be_retried(spark, output):
    df = spark.range(4, numPartitions=2)
    with pytest.raises(Exception, match="disk full"):
        folders.append_segment(
            df.where("id < 3 OR raise_error('disk full') IS NULL"), output, "batch"
        )
    assert folders.read_output(spark, output, "id BIGINT").count() == 0
    folders.append_segment(df, output, "batch")
    assert folders.read_output(spark, output, "id BIGINT").count() == 4


def test_open_log_selects_backend_from_uri():
    assert open_log("/data/log", max_batch_bytes=5) == FolderLog("/data/log", 5)
    assert open_log("kafka://one:9092,two:9092/shop", "writers", 500).source_options(
        startingOffsets="earliest"
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "shop",
        "failOnDataLoss": "false",
        "groupIdPrefix": "writers",
        "maxOffsetsPerTrigger": "500",
        "maxRecordsPerPartition": "500000",
        "startingOffsets": "earliest",
    }
    with pytest.raises(ValueError, match="topic"):
        open_log("kafka://one:9092")


def test_kafka_lookup_assigns_partitions_and_offset_ranges(spark):
    positions_df = make_df(
        spark, "log_partition BIGINT, log_offset BIGINT", [(2, 7), (0, 5), (2, 9)]
    )
    options = open_log("kafka://one:9092/shop").lookup_options(positions_df)
    assert "subscribe" not in options
    assert [
        json.loads(options[name])["shop"]
        for name in ("assign", "startingOffsets", "endingOffsets")
    ] == [
        [0, 2],
        {"0": 5, "2": 7},
        {"0": 6, "2": 10},
    ]


def test_from_kafka_maps_records_to_log_schema(spark):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    messages_df = from_kafka(
        make_df(spark, schema, [(None, b"{}", "shop", 3, 70, timestamp_at(1))])
    )
    assert messages_df.dtypes == make_df(spark, schemas.LOG_SCHEMA, []).dtypes
    assert collect_rows(messages_df) == [(3, 70, timestamp_at(1), b"{}")]


def test_open_store_selects_backend_from_uri():
    uri = "mongodb://db.example:27017/shop.events?w=majority"
    assert open_store("/data/documents") == FolderStore("/data/documents")
    assert open_store(uri).options() == {
        "connection.uri": uri,
        "database": "shop",
        "collection": "events",
    }
    with pytest.raises(ValueError, match="collection"):
        open_store("mongodb://db.example:27017/shop")


@pytest.fixture
def table(spark, output) -> KeyedTable:
    return KeyedTable(spark, output, ("day", "name"), col("day"))


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    spark, table, output
):
    table.upsert(
        make_df(
            spark,
            COUNTS_SCHEMA,
            [(1, "a", 1), (1, "", 2), (1, None, 3), (None, None, 4), (2, "a", 5)],
        )
    )
    unaffected_files = sorted(Path(output, "part=2").iterdir())
    for _ in range(2):
        table.upsert(
            make_df(
                spark, COUNTS_SCHEMA, [(1, None, 30), (None, None, 40), (3, "a", 6)]
            )
        )
        assert_same_rows(
            collect_rows(folders.read_output(spark, output, COUNTS_SCHEMA)),
            [
                (1, "a", 1),
                (1, "", 2),
                (1, None, 30),
                (None, None, 40),
                (2, "a", 5),
                (3, "a", 6),
            ],
        )
    assert sorted(Path(output, "part=2").iterdir()) == unaffected_files


def test_retry_completes_partially_merged_batch_without_double_counting(
    spark, table, output
):
    table.accumulate(make_df(spark, COUNTS_SCHEMA, []), "empty")
    table.accumulate(
        make_df(spark, COUNTS_SCHEMA, [(1, "a", 1), (2, "a", 1), (2, "b", None)]),
        "first",
    )
    second_batch_df = make_df(
        spark, COUNTS_SCHEMA, [(1, "a", 10), (1, "new", 10), (2, "a", 10)]
    )
    table.accumulate(second_batch_df.where("day = 1"), "second")
    table.accumulate(second_batch_df, "second")
    merged_rows = collect_rows(folders.read_output(spark, output, COUNTS_SCHEMA))
    assert_same_rows(
        merged_rows, [(1, "a", 11), (1, "new", 10), (2, "a", 11), (2, "b", None)]
    )


def test_crash_during_partition_overwrite_causes_no_data_loss(
    spark, table, output, monkeypatch
):
    def simulate_crash(schema):
        for file in Path(output, "part=1").iterdir():
            file.unlink()
        raise SystemExit

    table.accumulate(
        make_df(spark, COUNTS_SCHEMA, [(1, "a", 1), (1, "b", 1), (2, "a", 1)]), "first"
    )
    second_batch_df = make_df(spark, COUNTS_SCHEMA, [(1, "a", 10)])
    monkeypatch.setattr(table, "_apply", simulate_crash)
    with pytest.raises(SystemExit):
        table.accumulate(second_batch_df, "second")
    KeyedTable(spark, output, table.keys, table.partition).accumulate(
        second_batch_df, "second"
    )
    assert_same_rows(
        collect_rows(folders.read_output(spark, output, COUNTS_SCHEMA)),
        [(1, "a", 11), (1, "b", 1), (2, "a", 1)],
    )


def test_keyed_table_rejects_directory_with_unpartitioned_data(spark, output):
    make_df(spark, COUNTS_SCHEMA, [(1, "a", 1)]).write.parquet(output)
    with pytest.raises(ValueError, match="not partitioned"):
        KeyedTable(spark, output, ("day", "name"), col("day"))


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={session.CHECKPOINT_DIR_KEY: "hdfs://shared/checkpoints/"}
    )
    first_path, second_path = (
        session.new_scratch_path(fake_spark, "job") for _ in range(2)
    )
    assert (
        first_path.startswith("hdfs://shared/checkpoints/job-")
        and first_path != second_path
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(fake_spark)
