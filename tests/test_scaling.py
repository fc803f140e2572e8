"""Test risk scores and scaling recommendations with worked examples and stream/batch parity against a Python reference."""

import random

import pytest

from eventlens import schemas
from eventlens.jobs.advising import run_samples_to_advice
from eventlens.operators import scaling
from eventlens.policy import DEFAULT_POLICY, DEPLOYED_POLICY, Policy
from eventlens.sources.folders import read_output
from eventlens.streaming import scaling as live
from tests import plain
from tests.builders import (
    NAN,
    Inbox,
    timestamp_at,
    forget_last_commit,
    make_df,
    collect_rows,
    sample,
    make_tick_row,
)
from tests.comparison import assert_same_rows

# With these settings the risk score equals the lag.
LAG_ONLY_POLICY = Policy(lag_target=1, lag_weight=1, cost_weight=0)

# (risk score, replicas, expected action, expected desired replicas) for ticks 30 seconds apart.
TRACE = [
    (1.5, 1, "hold", 1),
    (1.5, 1, "up", 2),
    (1.5, 2, "cooldown", 2),
    (1.5, 2, "hold", 2),
    (1.0, 2, "hold", 2),
    (0.1, 2, "hold", 2),
    (NAN, 2, "hold", 2),
    (0.1, 2, "hold", 2),
    (0.1, 2, "hold", 2),
    (0.1, 2, "down", 1),
    (0.1, 1, "cooldown", 1),
    (0.1, 1, "hold", 1),
    (0.1, 1, "hold", 1),
    (0.1, 1, "hold", 1),
    (0.1, 3, "down", 2),
    (1.5, 9, "cooldown", 9),
    (1.5, 9, "hold", 9),
    (1.5, 9, "down", 6),
]
TRACE_TICKS = [
    make_tick_row(30 * n, lag=risk, replicas=replicas)
    for n, (risk, replicas, _, _) in enumerate(TRACE)
]


def test_risk_score_weights_lag_delay_trend_and_cost(spark):
    ticks = [
        make_tick_row(0, in_rate=2.0),
        make_tick_row(30, lag=250.0, p95=1200.0, in_rate=2.0, replicas=3),
        make_tick_row(60, lag=500.0, p95=2400.0, in_rate=10.0, replicas=3),
        make_tick_row(90, lag=None, p95=None, in_rate=None, replicas=0),
        make_tick_row(120, p95=NAN),
    ]
    scored_df = scaling.risk_score(
        scaling.rate_trend(make_df(spark, schemas.TICKS_SCHEMA, ticks)), DEPLOYED_POLICY
    )
    assert_same_rows(
        collect_rows(
            scaling.with_risk_band(scored_df, DEPLOYED_POLICY),
            "rate_trend",
            "risk_score",
            "band",
        ),
        [
            (20.0, 5 - 0.2 / 15, "high"),
            (0.0, 0.76, "mid"),
            (4.0, 2.56, "high"),
            (-1.0, -0.2 / 15, "low"),
        ]
        + [(0.0, NAN, "mid")],
    )


def test_recommendations_require_confirmation_and_respect_cooldown(spark):
    recommendations_df = scaling.compute_scaling_recommendations(
        make_df(spark, schemas.TICKS_SCHEMA, TRACE_TICKS), LAG_ONLY_POLICY
    )
    assert_same_rows(
        collect_rows(
            recommendations_df,
            "tick_at",
            "risk_score",
            "replicas",
            "action",
            "desired_replicas",
        ),
        [(timestamp_at(30 * n), *step) for n, step in enumerate(TRACE)],
    )


@pytest.mark.parametrize(
    "policy",
    [
        DEFAULT_POLICY,
        Policy(
            up_confirm=1, down_confirm=1, cooldown_seconds=0, up_step=3, min_replicas=2
        ),
        Policy(up_confirm=5, down_confirm=2, cooldown_seconds=30_000, down_step=2),
    ],
    ids=["default", "eager", "patient"],
)
def test_stream_matches_batch_with_restarts_duplicates_and_crash(
    spark, tmp_path, runner, output, policy
):
    rng = random.Random(3)
    ticks, lag = [], 0.0
    for second in sorted(
        rng.sample([*range(0, 9000, 30), *range(40_000, 49_000, 30)], 400)
    ):
        lag = rng.choice([lag] * 12 + [0.0, 300.0, 900.0, 900.0, NAN, None])
        rate = rng.choice([2.0] * 9 + [20.0, None])
        ticks.append(
            make_tick_row(
                second,
                lag,
                0.0,
                rate,
                NAN,
                rng.choice([None, 1, 3, 6, 8]),
                rng.choice("aab"),
            )
        )
    ticks[::9] = [
        ("overloaded", tick_at, 900.0, 0.0, 0.0, 0.0, 2)
        for _, tick_at, *_ in ticks[::9]
    ]
    inbox = Inbox(spark, tmp_path / "ticks", schemas.TICKS_SCHEMA)
    gauges_path = str(tmp_path / "gauges")
    for start, stop in ((0, 131), (120, 133), (133, 400)):
        inbox.add(rng.sample(ticks[start:stop] * 2, 2 * (stop - start)))
        live.write_recommendations(
            inbox.stream, output, runner, gauges_path, policy
        ).awaitTermination()
        if start == 0:
            forget_last_commit(runner)

    expected = list(plain.advice(ticks, policy))
    assert_same_rows(
        collect_rows(
            scaling.compute_scaling_recommendations(
                make_df(spark, schemas.TICKS_SCHEMA, ticks), policy
            )
        ),
        expected,
    )
    assert {"up", "down", "hold"} <= {row[-2] for row in expected}
    assert_same_rows(
        collect_rows(read_output(spark, output, live.RECOMMENDATIONS_SCHEMA)), expected
    )
    assert read_output(spark, gauges_path, live.GAUGES_SCHEMA).count() == 6 * len(ticks)


def test_stale_tick_does_not_overwrite_newer_snapshot(spark, tmp_path, runner, output):
    runs = {
        "first": [
            make_tick_row(60, lag=2.0),
            make_tick_row(0, lag=1.0, service="other"),
        ],
        "second": [
            make_tick_row(30, lag=9.0),
            make_tick_row(90, lag=3.0, service="other"),
        ],
    }
    for name, ticks in runs.items():
        inbox = Inbox(spark, tmp_path / name, schemas.TICKS_SCHEMA).add(ticks)
        live.gauge_snapshot(
            inbox.stream, output, runner.child(name), DEPLOYED_POLICY
        ).awaitTermination()
    snapshot_df = read_output(spark, output, live.GAUGES_SCHEMA)
    assert snapshot_df.count() == 12
    assert_same_rows(
        collect_rows(
            snapshot_df.where("gauge_name = 'consumer_lag'"),
            "service",
            "tick_at",
            "gauge_value",
        ),
        [("shop", timestamp_at(60), 2.0), ("other", timestamp_at(90), 3.0)],
    )


def test_open_alerts_and_streaks_persist_across_restarts(
    spark, tmp_path, runner, output
):
    lags = [
        300.0,
        250.0,
        300.0,
        NAN,
        301.0,
        0.0,
        0.0,
        302.0,
        303.0,
        0.0,
        None,
        1.0,
        2.0,
        3.0,
    ]
    ticks = [make_tick_row(30 * n, lag=lag) for n, lag in enumerate(lags)]
    inbox = Inbox(spark, tmp_path / "ticks", schemas.TICKS_SCHEMA)
    for batch in (ticks[:3], ticks[2:12], ticks[12:]):
        inbox.add(batch)
        live.sla_alerts(inbox.stream, output, runner, DEFAULT_POLICY).awaitTermination()
    assert_same_rows(
        collect_rows(read_output(spark, output, live.ALERTS_SCHEMA)),
        [
            ("shop", "lag", timestamp_at(120), "raised", 301.0),
            ("shop", "lag", timestamp_at(360), "cleared", 2.0),
        ],
    )


def test_derives_signals_and_recommendations_from_scraped_metrics(spark, output):
    rows = [
        sample(0, 1.0, "unrelated", service="quiet"),
        sample(0, 3.0, "deployment_replicas"),
    ]
    for second in range(0, 121, 5):
        rows.append(sample(second, 1000 + 4.0 * second, "events_sent_total"))
        rows.append(
            sample(
                second,
                500.0,
                "consumergroup_lag",
                consumergroup="store-writers",
                topic="shop-events",
            )
        )
        for pod in "ab":
            rows.append(
                sample(second, 1000 + 1.0 * second, "events_processed_total", pod)
            )
            for le, rate in (("1000", 0.9), ("5000", 1.0), ("+Inf", 1.0)):
                rows.append(
                    sample(
                        second,
                        1000 + rate * second,
                        "processing_delay_ms_bucket",
                        pod,
                        le=le,
                    )
                )
    recommendations_df = run_samples_to_advice(
        make_df(spark, schemas.SAMPLES_SCHEMA, rows), output, DEPLOYED_POLICY
    )
    by_tick = {row[:2]: row[2:] for row in collect_rows(recommendations_df)}
    assert_same_rows(
        [by_tick["quiet", timestamp_at(0)]],
        [(0.0, 0.0, 0.0, 0.0, 1, -0.2 / 15, "hold", 1)],
    )
    assert_same_rows(
        [by_tick["shop", timestamp_at(120)]],
        [(500.0, 3000.0, 4.0, 2.0, 3, 0.9 + 0.875 - 0.04, "hold", 3)],
    )
    assert [by_tick["shop", timestamp_at(30 * n)][-2] for n in range(5)] == [
        "hold",
        "hold",
        "up",
        "cooldown",
        "hold",
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"up_confirm": 0},
        {"cooldown_seconds": -1},
        {"min_replicas": 7},
        {"down_threshold": 2},
    ],
)
def test_policy_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Policy(**settings)
