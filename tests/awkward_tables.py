"""Generate synthetic tables with frequent edge cases: ties, exact boundaries, long gaps, duplicates, nulls and NaN.

The malformed payloads and files are synthetic test data.
"""

import json
import random
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq

from eventlens.schemas import TABLE_SCHEMAS
from tests.builders import (
    INF,
    MISSING,
    NAN,
    make_arrow_table,
    timestamp_at,
    make_event_payload,
    iso_timestamp_at,
)

USERS = ["hot", "hot", "hot", "U1", "U2", "u1", "", "ü", None]
PRODUCTS = [
    "P1",
    "P1",
    "P1",
    "P2",
    "P3",
    "P4",
    "P5",
    "P1 ",
    "",
    "Ａ",
    "\U0001f600",
    None,
]
EVENT_TYPES = [
    "view_product",
    "view_product",
    "add_to_cart",
    "add_to_cart",
    "purchase",
    "purchase",
    "Purchase",
    "",
    None,
]
CATEGORIES = ["Books", "Toys", "Toys ", 'a,"b"\n', "", None]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    log_rows = _generate_log_rows(rng)
    lake_rows = _generate_lake_rows(rng)
    ticks = _generate_ticks(rng)
    tables = {
        "product_catalog": [
            (rng.choice(PRODUCTS), rng.choice(CATEGORIES)) for _ in range(8)
        ],
        "event_log": log_rows,
        "deliveries": _generate_deliveries(rng, log_rows),
        "send_attempts": [
            (
                rng.choice("ab"),
                timestamp_at(time),
                rng.choice([None, None, "", "refused"]),
            )
            for time in _generate_times(rng, 60, [0, 1, 5, 86400])
        ],
        "upload_files": [
            (f"é {n}/f.json", timestamp_at(rng.randrange(3)), _generate_json_text(rng))
            for n in range(40)
        ],
        "pushed_requests": [
            (n, timestamp_at(n), _generate_json_text(rng)) for n in range(40)
        ],
        "event_lake": lake_rows,
        "event_documents": _generate_documents(rng, lake_rows),
        "metric_samples": _generate_samples(rng),
        "partition_offsets": _generate_offsets(rng),
        "scaler_ticks": ticks,
        "experiment_runs": _generate_runs(rng, ticks),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rng.sample(rows, len(rows))),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_times(
    rng: random.Random, count: int, gaps: list[float], start: float = -600
) -> list[float]:
    return list(accumulate(rng.choices(gaps, k=count), initial=start))


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _generate_payload(rng: random.Random, time: float) -> bytes | None:
    if rng.random() < 0.25:
        return rng.choice(
            [
                None,
                b"",
                b"\xff{}",
                b"{}",
                b"7",
                b"[%s]" % make_event_payload(),
                make_event_payload()[:-1],
                make_event_payload() + b"x",
                make_event_payload(),
            ]
        )
    created = int(time) - rng.choice([0, 0, 0, 1, 5, 60, 70, 400, 90000, -10])
    timestamps = [iso_timestamp_at(created)] * 6 + [
        iso_timestamp_at(created)[:-1],
        iso_timestamp_at(created + 7200)[:-5] + "+02:00",
        iso_timestamp_at(created)[:10],
    ]
    payload = make_event_payload(
        user_id=rng.choice([*USERS, 7, True, {"id": "7"}]),
        event_type=rng.choice([*EVENT_TYPES, MISSING, ["purchase"]]),
        product_id=rng.choice([*PRODUCTS, 1]),
        timestamp=rng.choice(
            [
                *timestamps,
                int(timestamp_at(created).timestamp() * 1000),
                "2026-02-30T00:00:00Z",
                1.5,
                None,
            ]
        ),
        price=rng.choice(
            [
                5,
                5,
                7,
                -3,
                2.5,
                4.0,
                2**31,
                "6",
                "1e2",
                "06",
                " 6",
                "",
                "n/a",
                False,
                [1],
                None,
                MISSING,
            ]
        ),
        extra=rng.choice([MISSING, MISSING, MISSING, {"price": 1}, '"price":2']),
    )
    return payload.replace(b",", b",\n ") if rng.random() < 0.2 else payload


def _generate_log_rows(rng: random.Random) -> list[tuple]:
    offsets = dict.fromkeys(range(3), 99_990)
    rows = []
    for time in _generate_times(rng, 400, [0, 0, 1, 1, 5, 10, 60]):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 12 + [2, 7, 250_000])
        rows.append(
            (
                partition,
                offsets[partition],
                timestamp_at(time - rng.choice([0, 0, 0, 30])),
                _generate_payload(rng, time),
            )
        )
    return rows


def _generate_deliveries(rng: random.Random, log_rows: list[tuple]) -> list[tuple]:
    rows = [(9, 0, "a", timestamp_at(0))]
    for partition, offset, appended_at, _ in rng.choices(
        log_rows[:-10], k=len(log_rows)
    ):
        delay = timestamp_at(
            rng.choice([0, 0.0109, 0.1, 1.2, 1.201, -0.001, 5, 90])
        ) - timestamp_at(0)
        rows.append(
            (
                partition,
                offset + rng.choice([0] * 9 + [1]),
                rng.choice("ab"),
                appended_at + delay,
            )
        )
    return _with_duplicates(rng, rows)


def _generate_json_text(rng: random.Random) -> str | None:
    event = make_event_payload(rng.randrange(3)).decode()
    arrays = [
        f"[{event}]",
        f"[\r\n {event},\n\n{event} ]\n",
        f"[null, 1, {json.dumps(event)}, [{event}], {event}]",
        "[]",
    ]
    return rng.choice(
        [
            *arrays,
            *arrays,
            event,
            f"{event}\n{event}",
            f"[{event}",
            f"[{event}] []",
            "null",
            '"[]"',
            " ",
            "",
            None,
        ]
    )


def _generate_lake_rows(rng: random.Random) -> list[tuple]:
    gaps = [0] * 6 + [0.000001, 1, 10] * 5 + [600, 1799, 1800, 1800, 1801, 30000]
    rows = [
        (
            rng.choice(PRODUCTS),
            rng.choice(USERS),
            rng.choice(EVENT_TYPES),
            timestamp_at(time) if rng.random() < 0.95 else None,
            rng.choice([5, 5, -5, 0, 2**31 - 1, None]),
            rng.choice(CATEGORIES),
        )
        for time in _generate_times(rng, 900, gaps)
    ]
    return _with_duplicates(rng, [*rows, (None,) * 6])


def _generate_documents(rng: random.Random, lake_rows: list[tuple]) -> list[tuple]:
    rows = []
    for index, (product, user, event_type, time, _, _) in enumerate(
        rng.choices(lake_rows[:200], k=300)
    ):
        time_text = time and rng.choice(
            [time.isoformat(), time.isoformat()[:-6], "1772323200000"]
        )
        rows.append(
            (
                f"{rng.choice('aBé')}{index}",
                user,
                event_type,
                product,
                time_text,
                rng.choice([2.5, -1, None]),
            )
        )
    return rows


def _generate_samples(rng: random.Random) -> list[tuple]:
    lag_labels = {"consumergroup": "store-writers", "topic": "shop-events"}
    series = [
        *((f"events_{name}_total", {}) for name in ("sent", "processed", "failed")),
        *(
            (f"processing_delay_ms_{name}", {"job": "consumer"})
            for name in ("sum", "count")
        ),
        *(
            ("processing_delay_ms_bucket", {"job": "consumer", "le": le})
            for le in ("100", "1000", "+Inf")
        ),
        *(
            ("process_cpu_seconds_total", {"job": job})
            for job in ("consumer", "Consumer")
        ),
        *(
            ("consumergroup_lag", {**lag_labels, "partition": partition})
            for partition in "01"
        ),
        ("consumergroup_lag", {**lag_labels, "topic": "shop-events-retry"}),
        ("deployment_replicas", {}),
    ]
    rows = []
    for service, pod in ("aa", "ab", "ba"):
        scrape_times = _generate_times(
            rng, 30, [0, 5, 5, 5, 5, 5, 5.5, 7.5, 30, 60, 300, 305], start=-300
        )
        scrape_times += [time + 3 * 3600 for time in scrape_times[:8]]
        for metric, labels in series:
            value = 0.0
            for time in scrape_times:
                value = rng.choice([value + 10.5] * 5 + [value, 0.0, 2.0, -1.0])
                sample_value = rng.choice([value] * 12 + [None, NAN, INF])
                rows.append(
                    (
                        service,
                        pod,
                        metric,
                        rng.sample(list(labels.items()), len(labels)),
                        timestamp_at(time),
                        sample_value,
                    )
                )
    return _with_duplicates(rng, rows)


def _generate_offsets(rng: random.Random) -> list[tuple]:
    rows = []
    poll_times = _generate_times(rng, 80, [5, 5, 10, 15, 30, 0.5, 40000, 200000])
    for group, partition in (("g", 0), ("g", 1), ("G", 0)):
        end = committed = 999_990
        for time in poll_times:
            end += rng.choice([0, 0, 1, 3, -2, 1_500_000])
            committed = rng.choice(
                [committed] * 6 + [end, end - 1, end + 1, committed - 5]
            )
            rows.append(
                (
                    group,
                    "t",
                    partition,
                    timestamp_at(time),
                    end,
                    rng.choice([committed] * 9 + [-1, None]),
                )
            )
    return _with_duplicates(rng, rows)


def _generate_ticks(rng: random.Random) -> list[tuple]:
    rows = [("silent", timestamp_at(0), None, None, None, None, None)]
    for service, count in (("hot", 260), ("b", 60)):
        load = 0.0
        for time in _generate_times(
            rng, count, [30] * 16 + [1, 29, 60, 120, 21600 - 120, 50000]
        ):
            load = rng.choice([load] * 9 + [0.0, 1.0, 3.0])
            lag, p95 = (
                rng.choice([load * target] * 14 + [None, NAN]) for target in (250, 1200)
            )
            in_rate, out_rate = (
                rng.choice([2.0] * 12 + [0.0, 3.0, None, NAN]) for _ in range(2)
            )
            rows.append(
                (
                    service,
                    timestamp_at(time),
                    lag,
                    p95,
                    in_rate,
                    out_rate,
                    rng.choice([None, 0, 1, 2, 2, 2, 6, 15, 16]),
                )
            )
    return _with_duplicates(rng, rows)


def _generate_runs(rng: random.Random, ticks: list[tuple]) -> list[tuple]:
    rows = []
    for run_id, (service, started_at, *_) in enumerate(rng.choices(ticks, k=60)):
        ended_at = started_at + (
            timestamp_at(rng.choice([600, 600, 900, 30, 0, -60, 1e5, 2e11]))
            - timestamp_at(0)
        )
        labels = rng.choice(["steady", "Steady", None]), rng.choice(
            ["baseline", "proposed"] * 3 + ["Proposed", None]
        )
        service, started_at, ended_at = (
            rng.choice([value] * 15 + [None])
            for value in (service, started_at, ended_at)
        )
        rows.append((run_id, service, *labels, started_at, ended_at, None))
    return rows
