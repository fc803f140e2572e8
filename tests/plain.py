"""Pure-Python helpers for computing expected query results row by row. Not optimized for speed."""

import json
import math
import re
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta, timezone
from operator import attrgetter

import pyarrow.parquet as pq

from eventlens.policy import Policy

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
Tick = namedtuple(
    "Tick", "service tick_at consumer_lag p95_delay_ms in_rate out_rate replicas"
)


class Tables:
    """Lazily load a folder's Parquet tables as attributes, each a list of named tuples. Label maps become frozensets of pairs."""

    def __init__(self, folder: str):
        self.folder = folder

    def __getattr__(self, name: str) -> list:
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        raw_rows = zip(*table.to_pydict().values())
        setattr(
            self,
            name,
            [
                row_type(*(frozenset(v) if isinstance(v, list) else v for v in values))
                for values in raw_rows
            ],
        )
        return getattr(self, name)


def group_by(rows: Iterable, key: str | Callable) -> dict:
    """Group rows by a key function or by space-separated field names."""
    key = attrgetter(*key.split()) if isinstance(key, str) else key
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def deduplicate_and_sort(rows: Iterable, time_field: str) -> list:
    """Return the first row for each timestamp, in ascending time order."""
    return [group[0] for _, group in sorted(group_by(rows, time_field).items())]


def seconds(count: float) -> timedelta:
    return timedelta(seconds=count)


def floor_timestamp(timestamp: datetime, step: float) -> datetime:
    return timestamp - (timestamp - EPOCH) % seconds(step)


def ceil_timestamp(timestamp: datetime, step: float) -> datetime:
    return timestamp + (EPOCH - timestamp) % seconds(step)


def make_time_grid(start: datetime, end: datetime, step: float) -> list[datetime]:
    return [
        start + seconds(step) * i for i in range((end - start) // seconds(step) + 1)
    ]


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def drop_missing(values: Iterable) -> list:
    return [value for value in values if value is not None and not math.isnan(value)]


def mean(values: Iterable) -> float | None:
    valid_values = drop_missing(values)
    return sum(valid_values) / len(valid_values) if valid_values else None


def filter_purchases(events: Iterable) -> list:
    return [event for event in events if event.event_type == "purchase"]


def sum_revenue(events: Iterable) -> float:
    return float(sum(event.price or 0 for event in filter_purchases(events)))


def parse_json(text: bytes | str | None, invalid=None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return invalid


def dict_or_empty(value) -> dict:
    return value if isinstance(value, dict) else {}


def parse_timestamp(text) -> datetime | None:
    if not (
        isinstance(text, str) and re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", text)
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def compute_delivery_delays(tables: Tables) -> list[tuple]:
    """Return (delivery, delay in milliseconds) for each delivery of a message with a valid timestamp."""
    created_at_ms = {}
    for message in tables.event_log:
        timestamp = dict_or_empty(parse_json(message.payload)).get("timestamp")
        if parse_timestamp(timestamp) or type(timestamp) is int:
            created_at_ms[message[:2]] = (
                (parse_timestamp(timestamp) - EPOCH) // seconds(0.001)
                if parse_timestamp(timestamp)
                else timestamp
            )
    matched_deliveries = (
        delivery for delivery in tables.deliveries if delivery[:2] in created_at_ms
    )
    return [
        (
            delivery,
            (delivery.received_at - EPOCH) // seconds(0.001)
            - created_at_ms[delivery[:2]],
        )
        for delivery in matched_deliveries
    ]


def iter_counter_increments(samples: Iterable) -> Iterator[tuple]:
    """Yield (previous, current, increment) for consecutive finite samples in each counter series."""
    finite_samples = (sample for sample in samples if is_finite(sample.sample_value))
    for series in group_by(
        finite_samples, "service pod metric_name label_map"
    ).values():
        points = deduplicate_and_sort(
            sorted(series, key=attrgetter("sample_value"), reverse=True), "sampled_at"
        )
        for previous, current in zip(points, points[1:]):
            delta = current.sample_value - previous.sample_value
            yield previous, current, delta if delta >= 0 else current.sample_value


def advice(ticks: Iterable, policy: Policy) -> Iterator[tuple]:
    """Simulate the autoscaler, yielding each tick with defaults applied, plus its risk, action and desired replicas."""
    for service, service_ticks in group_by(map(Tick._make, ticks), "service").items():
        previous_rate = 0.0
        high_streak = 0
        low_streak = 0
        last_scaled_at = None
        for tick in deduplicate_and_sort(service_ticks, "tick_at"):
            lag, p95, rate, out_rate = (value or 0.0 for value in tick[2:6])
            replicas = desired = tick.replicas or 1
            trend = (rate - previous_rate) / max(previous_rate, 0.1)
            previous_rate = rate
            risk = (
                policy.lag_weight * lag / policy.lag_target
                + policy.delay_weight * p95 / policy.delay_target_ms
            )
            risk = (
                risk
                + policy.trend_weight * max(trend, 0)
                - policy.cost_weight * replicas / policy.max_replicas
            )
            action = (
                "cooldown"
                if last_scaled_at
                and tick.tick_at - last_scaled_at < seconds(policy.cooldown_seconds)
                else "hold"
            )
            if action == "hold":
                high_streak = (high_streak + 1) * (risk > policy.up_threshold)
                low_streak = (low_streak + 1) * (risk < policy.down_threshold)
                if high_streak >= policy.up_confirm:
                    desired = min(replicas + policy.up_step, policy.max_replicas)
                if low_streak >= policy.down_confirm:
                    desired = max(replicas - policy.down_step, policy.min_replicas)
            if desired != replicas:
                action = "up" if desired > replicas else "down"
                high_streak = 0
                low_streak = 0
                last_scaled_at = tick.tick_at
            yield service, tick.tick_at, lag, p95, rate, out_rate, replicas, risk, action, desired
