"""Tests for late data, restarts, reprocessed micro-batches and state size."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from eventlens import schemas
from eventlens.operators.events import flatten_window
from eventlens.sources.folders import read_output
from eventlens.sources.log import FolderLog
from eventlens.streaming import enrichment, log_health, shoppers, totals
from eventlens.streaming.replay import Replay, run_to_completion
from eventlens.streaming.runner import QueryGroup, Runner
from tests.builders import (
    NAN,
    Inbox,
    timestamp_at,
    make_event_payload,
    forget_last_commit,
    make_df,
    make_lake_row,
    make_log_rows,
    collect_rows,
    sample,
)
from tests.comparison import assert_same_rows
from tests.plain import floor_timestamp


@pytest.fixture
def log(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "log", schemas.LOG_SCHEMA)


@pytest.fixture
def lake(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "lake", schemas.LAKE_SCHEMA)


def _drain(query) -> int:
    """Wait for the query to terminate and return its final state row count."""
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def _read_batch_state(spark, runner: Runner, batch: int):
    return spark.read.parquet(f"{runner.checkpoint}/carried/{batch % 2}")


def test_window_is_emitted_once_and_accepts_late_events_only_while_open(
    spark, lake, runner, output
):
    # Per micro-batch: (event times, counts of finalized windows by start time, number of open windows).
    steps = [
        ([1, 9, 10, 75], {0: 2}, 2),
        ([5, 12], {}, 2),
        ([80], {10: 2}, 2),
        ([600], {70: 1, 80: 1}, 1),
    ]
    expected = []
    for event_seconds, finalized_counts, num_open_windows in steps:
        lake.add(
            make_lake_row("U1", "purchase", "P1", second) for second in event_seconds
        )
        assert (
            _drain(enrichment.write_window_counts(lake.stream, output, runner))
            == num_open_windows
        )
        expected += [
            (timestamp_at(start), count) for start, count in finalized_counts.items()
        ]
        counts_df = flatten_window(read_output(spark, output, enrichment.WINDOW_COUNTS))
        assert_same_rows(
            collect_rows(counts_df, "window_start", "event_count"), expected
        )


@pytest.mark.parametrize("size", [10, 17])
def test_pre_epoch_events_are_counted_in_aligned_windows(
    spark, lake, runner, output, size
):
    event_times = [
        datetime(1, 1, 2, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
        timestamp_at(1),
    ]
    lake.add(
        ("P1", "U1", "purchase", event_time, 1, None)
        for event_time in [*event_times, timestamp_at(600)]
    )
    _drain(
        enrichment.write_window_counts(lake.stream, output, runner, f"{size} seconds")
    )
    counts_df = flatten_window(read_output(spark, output, enrichment.WINDOW_COUNTS))
    assert_same_rows(
        collect_rows(counts_df, "window_start", "event_count"),
        [(floor_timestamp(event_time, size), 1) for event_time in event_times],
    )


def test_running_totals_start_at_zero_and_accumulate_across_restarts(
    spark, tmp_path, runner, output
):
    store = Inbox(spark, tmp_path / "store", schemas.DOCUMENTS_SCHEMA)

    def run_and_collect_totals():
        totals.start_running_totals(store.stream, output, runner).awaitTermination()
        return collect_rows(read_output(spark, output, totals.TOTALS_SCHEMA))

    assert run_and_collect_totals() == [(0, 0, 0.0)]
    store.add(
        [
            ("1", "U1", "purchase", "P1", None, 2.5),
            ("2", "U1", "view_product", "P1", None, 9.0),
        ]
    )
    assert run_and_collect_totals() == [(2, 1, 2.5)]
    forget_last_commit(runner)
    store.add([("3", "U1", "purchase", "P1", None, -1.0)])
    assert run_and_collect_totals() == [(3, 2, 1.5)]


def test_daily_totals_read_lake_once_and_merge_idempotently(spark, log, runner, output):
    history_df = make_df(
        spark,
        schemas.LAKE_SCHEMA,
        [
            make_lake_row("U1", "purchase", "P1", -1),
            make_lake_row("U1", "purchase", "P1", 0),
        ],
    )
    log.add(make_log_rows(make_event_payload(5), None))
    totals.merge_daily_totals(log.stream, history_df, output, runner).awaitTermination()
    forget_last_commit(runner)
    log.add(make_log_rows(make_event_payload(-5, price=1), first_offset=2))
    unreadable_df = history_df.where("raise_error('the lake was read again') IS NULL")
    totals.merge_daily_totals(
        log.stream, unreadable_df, output, runner
    ).awaitTermination()
    assert_same_rows(
        collect_rows(read_output(spark, output, totals.DAILY_TOTALS_SCHEMA)),
        [
            (date(2026, 2, 28), "P1", 2, 2, 11.0),
            (date(2026, 3, 1), "P1", 2, 2, 20.0),
            (None, None, 1, 0, 0.0),
        ],
    )


def test_late_purchase_updates_its_event_time_window(spark, log, runner, output):
    catalog_df = make_df(spark, schemas.CATALOG_SCHEMA, [("P1", "Books")])
    for payloads in (
        [make_event_payload(0, price=None), make_event_payload(900_000, price=1.5)],
        [make_event_payload(599)],
    ):
        log.add(make_log_rows(*payloads))
        assert (
            _drain(totals.category_revenue(log.stream, catalog_df, output, runner)) == 0
        )
        forget_last_commit(runner)
    assert_same_rows(
        collect_rows(read_output(spark, output, totals.CATEGORY_REVENUE_SCHEMA)),
        [
            (timestamp_at(0), "Books", 2, 10.0),
            (timestamp_at(900_000), "Books", 1, None),
        ],
    )


def test_chained_resends_are_deduplicated_across_batches_and_evicted_from_state(
    spark, log, runner, output
):
    batches = [
        [(0, b"a"), (1, b"b"), (2, None), (3, None)],
        [(60, b"a"), (62, b"b")],
        [(120, b"a"), (181, b"a"), (400, b"c")],
    ]
    for messages in batches:
        log.add(
            (0, second, timestamp_at(second), payload) for second, payload in messages
        )
        log_health.drop_resends(log.stream, output, runner).awaitTermination()
        forget_last_commit(runner)
    assert_same_rows(
        collect_rows(
            read_output(spark, output, schemas.LOG_SCHEMA), "log_offset", "payload"
        ),
        [
            (0, b"a"),
            (1, b"b"),
            (2, None),
            (3, None),
            (62, b"b"),
            (181, b"a"),
            (400, b"c"),
        ],
    )
    assert collect_rows(_read_batch_state(spark, runner, batch=2)) == [
        (b"c", timestamp_at(400))
    ]


def test_overdue_messages_are_reported_once_and_evicted_from_state(
    spark, tmp_path, log, runner, output
):
    deliveries = Inbox(spark, tmp_path / "deliveries", schemas.DELIVERIES_SCHEMA)
    log.add(make_log_rows(None, None, None))
    deliveries.add([(0, 0, "a", timestamp_at(1.2))])
    _drain(log_health.overdue_messages(log.stream, deliveries.stream, output, runner))
    log.add(make_log_rows(None, first_offset=500))
    deliveries.add(
        [
            (0, 1, "a", timestamp_at(2.201)),
            (0, 2, "a", timestamp_at(3)),
            (0, 500, "a", timestamp_at(500)),
        ]
    )
    assert (
        _drain(
            log_health.overdue_messages(log.stream, deliveries.stream, output, runner)
        )
        == 0
    )
    assert collect_rows(read_output(spark, output, log_health.OVERDUE_SCHEMA)) == [
        (0, 1, timestamp_at(1), timestamp_at(2.2))
    ]
    assert collect_rows(_read_batch_state(spark, runner, batch=1), "log_offset") == [
        (500,)
    ]


def test_overdue_message_cutoff_has_microsecond_precision(
    spark, tmp_path, log, runner, output
):
    log.add(
        (0, offset, timestamp_at(second), None)
        for offset, second in enumerate([0.000498, 0.000499, 0.0005, 61.2005])
    )
    deliveries = Inbox(spark, tmp_path / "deliveries", schemas.DELIVERIES_SCHEMA).add(
        [(0, 9, "a", timestamp_at(99))]
    )
    _drain(log_health.overdue_messages(log.stream, deliveries.stream, output, runner))
    assert_same_rows(
        collect_rows(
            read_output(spark, output, log_health.OVERDUE_SCHEMA), "log_offset"
        ),
        [(0,), (1,)],
    )


def test_delay_metrics_include_messages_appended_while_query_runs(
    spark, tmp_path, log, output
):
    source = FolderLog(log.path)
    deliveries = Inbox(spark, tmp_path / "deliveries", schemas.DELIVERIES_SCHEMA)
    runner = Runner(str(tmp_path / "live"))
    query = log_health.streaming_delay_metrics(
        deliveries.stream, source, output, runner
    )
    for offset, delay in enumerate([0.05, 2.0]):
        log.add(make_log_rows(make_event_payload(offset), first_offset=offset))
        deliveries.add([(0, offset, "a", timestamp_at(offset + delay))])
        query.processAllAvailable()
    query.stop()
    forget_last_commit(runner)
    _drain(
        log_health.streaming_delay_metrics(
            deliveries.stream, source, output, replace(runner, drain=True)
        )
    )
    assert collect_rows(
        read_output(spark, output, log_health.DELAY_METRICS_SCHEMA)
    ) == [("a", timestamp_at(0), 2, 2050.0, [0, 1, 1, 1, 1, 1, 2])]


def test_downsampling_window_is_finalized_across_restarts_and_evicted_from_state(
    spark, tmp_path, runner, output
):
    samples = Inbox(spark, tmp_path / "samples", schemas.SAMPLES_SCHEMA)
    samples.add([sample(0, 5.0, a="1", b="2"), sample(10, 1.0, a="1", b="2")])
    _drain(log_health.downsample_series(samples.stream, output, runner))
    forget_last_commit(runner)
    samples.add(
        [
            sample(10, 3.0, b="2", a="1"),
            sample(5, 9.0, a="1", b="2"),
            sample(20, NAN),
            sample(600, 7.0),
        ]
    )
    assert _drain(log_health.downsample_series(samples.stream, output, runner)) == 0
    assert collect_rows(_read_batch_state(spark, runner, batch=1), "sampled_at") == [
        (timestamp_at(600),)
    ]
    assert_same_rows(
        [
            row[3:]
            for row in collect_rows(
                read_output(spark, output, log_health.SERIES_MINUTES_SCHEMA)
            )
        ],
        [
            ("a=1,b=2", timestamp_at(0), 3, 3.0, 9.0, 3.0),
            ("", timestamp_at(600), 1, 7.0, 7.0, 7.0),
        ],
    )


def test_pending_carts_stay_in_state_until_purchased_or_abandoned(
    spark, lake, runner, output
):
    cart, purchase = "add_to_cart", "purchase"
    batches = [
        [("in time", cart, 0), ("too slow", cart, 0), ("out of order", purchase, 30)],
        [
            ("out of order", cart, 20),
            ("in time", purchase, 1800),
            ("too slow", purchase, 1801),
        ],
        [
            ("far too late", cart, 10),
            ("undecided", cart, 2000),
            ("anyone", "view_product", 2000 + 31 * 60),
        ],
    ]
    for events in batches:
        lake.add(
            make_lake_row(user_id, event_type, "P1", second)
            for user_id, event_type, second in events
        )
        shoppers.abandoned_carts(lake.stream, output, runner).awaitTermination()
        forget_last_commit(runner)
    assert collect_rows(
        read_output(spark, output, shoppers.ABANDONED_CARTS_SCHEMA)
    ) == [("too slow", "P1", timestamp_at(0), 10)]
    assert_same_rows(
        collect_rows(_read_batch_state(spark, runner, batch=2), "user_id"),
        [("undecided",), (None,)],
    )


def test_snapshots_do_not_overwrite_unrelated_table(spark, log, runner, output):
    spark.range(3).write.parquet(output)
    with pytest.raises(FileExistsError):
        totals.publish_totals(
            make_df(spark, totals.TOTALS_SCHEMA, [(1, 1, 1.0)]), output
        )
    log.add(make_log_rows(make_event_payload()))
    with pytest.raises(StreamingQueryException, match="not an earlier output"):
        shoppers.heavy_users(log.stream, output, runner).awaitTermination()
    assert_same_rows(collect_rows(spark.read.parquet(output)), [(0,), (1,), (2,)])


def test_heavy_user_estimates_stay_within_error_bounds_with_few_counters(
    spark, log, runner, output
):
    rng = random.Random(5)
    num_counters = 19
    min_share = 0.1
    user_ids = (
        ["early"] * 150
        + [""] * 130
        + [f"U{rng.randrange(200)}" for _ in range(790)]
        + ["late"] * 130
    )
    for batch_start in range(0, len(user_ids), 400):
        log.add(
            make_log_rows(
                *(
                    make_event_payload(user_id=user_id)
                    for user_id in user_ids[batch_start : batch_start + 400]
                ),
                make_event_payload(user_id=7),
            )
        )
        shoppers.heavy_users(
            log.stream, output, runner, min_share, num_counters
        ).awaitTermination()
        assert (
            _read_batch_state(spark, runner, batch_start // 400).count()
            <= num_counters + 1
        )
        forget_last_commit(runner)
    heavy_user_rows = collect_rows(
        read_output(spark, output, shoppers.HEAVY_USERS_SCHEMA)
    )
    assert {user_id for user_id, _, _ in heavy_user_rows} == {"early", "", "late"}
    for user_id, estimate, total in heavy_user_rows:
        assert total == len(user_ids)
        assert 0 <= Counter(user_ids)[user_id] - estimate <= total / (num_counters + 1)


def _collect_replay_batches(replay: Replay, column: str) -> list[list]:
    batches = []

    def start_query(stream_df, output, runner):
        return runner.each_batch(
            stream_df,
            lambda batch: batches.append(
                [row[0] for row in collect_rows(batch.rows, column)]
            ),
        )

    run_to_completion(start_query, schemas.LAKE_SCHEMA, replay)
    return batches


def test_replay_emits_all_rows_in_time_ordered_bounded_batches(spark):
    event_seconds = [*random.Random(1).sample(range(100), 100), None]
    events_df = make_df(
        spark,
        schemas.LAKE_SCHEMA,
        [make_lake_row("U1", "purchase", "P1", second) for second in event_seconds],
    )
    boundary_micros = [
        int(timestamp_at(second).timestamp() * 1e6) for second in (50, 25, 75)
    ]
    batches = _collect_replay_batches(
        Replay(events_df, "event_time", boundary_micros), "event_time"
    )
    assert [
        event_time for batch in batches for event_time in sorted(filter(None, batch))
    ] == [timestamp_at(second) for second in range(100)]
    assert sum(map(len, batches)) == 101 and max(map(len, batches)) <= 30


def test_query_failure_stops_other_queries_in_group(spark, log, tmp_path):
    def fail_batch(batch):
        raise OSError("the store is down")

    live_runner = Runner(str(tmp_path / "checkpoint"))
    log.add(make_log_rows(make_event_payload()))
    with pytest.raises(Exception, match="the store is down"), QueryGroup() as group:
        group.add(
            live_runner.child("healthy").each_batch(log.stream, lambda batch: None)
        )
        group.add(live_runner.child("failing").each_batch(log.stream, fail_batch))
        group.wait_for(any)
    assert not spark.streams.active
