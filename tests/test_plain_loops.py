"""Compare named queries with independent pure-Python reference implementations, each named after its query."""

import statistics
from bisect import bisect_right
from collections import Counter
from dataclasses import replace
from itertools import accumulate, groupby, pairwise, product

import pytest

from eventlens.plans.registry import get_named_queries
from eventlens.policy import DEPLOYED_POLICY
from tests import plain
from tests.builders import collect_rows
from tests.comparison import assert_same_rows
from tests.plain import (
    ceil_timestamp,
    dict_or_empty,
    floor_timestamp,
    make_time_grid,
    group_by,
    deduplicate_and_sort,
    parse_timestamp,
    is_finite,
    mean,
    parse_json,
    seconds,
)

REFERENCE_QUERIES = {}


def loop(function):
    REFERENCE_QUERIES[function.__name__] = function
    return function


def _to_date(timestamp):
    return timestamp and timestamp.date()


def _count_distinct(values) -> int:
    return len(set(values) - {None})


def _min_max(values) -> tuple:
    non_null = set(values) - {None}
    return min(non_null, default=None), max(non_null, default=None)


@loop
def activity_rollup(tables):
    for depth in range(4):
        groups = group_by(
            tables.event_lake,
            lambda e: (_to_date(e.event_time), e.category, e.event_type)[:depth],
        )
        for key, events in groups.items():
            user_count = _count_distinct(event.user_id for event in events)
            yield depth, *key, *[None] * (3 - depth), len(
                events
            ), user_count, plain.sum_revenue(events)


@loop
def category_counts(tables):
    return Counter(event.category for event in tables.event_lake).items()


@loop
def top_products(tables):
    valid_purchases = (
        e
        for e in plain.filter_purchases(tables.event_lake)
        if None not in (e.product_id, e.price)
    )
    for category, sales in group_by(valid_purchases, "category").items():
        ranked = sorted(
            (-plain.sum_revenue(rows), product_id, len(rows))
            for product_id, rows in group_by(sales, "product_id").items()
        )
        for rank, (neg_revenue, product_id, count) in enumerate(ranked[:10], 1):
            yield category, rank, product_id, count, -neg_revenue, (
                -neg_revenue / total if (total := plain.sum_revenue(sales)) else None
            )


@loop
def traffic_bursts(tables):
    counts = Counter(
        floor_timestamp(event.event_time, 600)
        for event in tables.event_lake
        if event.event_time
    )
    for start, count in counts.items():
        prev_hour_count = sum(
            counts[start - seconds(600 * offset)] for offset in range(1, 7)
        )
        if prev_hour_count and 6 * count >= 5 * prev_hour_count:
            yield start, count, prev_hour_count, 6 * count / prev_hour_count, (
                "10x" if 6 * count >= 10 * prev_hour_count else "5x"
            )


def _get_categories_by_product(tables) -> dict:
    entries_by_product = group_by(tables.product_catalog, "product_id")
    return {
        product_id: {entry.category for entry in entries} - {None}
        for product_id, entries in entries_by_product.items()
    }


@loop
def catalog_load(tables):
    entry_counts = Counter(entry.product_id for entry in tables.product_catalog)
    for product_id, categories in _get_categories_by_product(tables).items():
        issues = dict(
            no_id=product_id is None,
            conflict=len(categories) > 1,
            repeated=entry_counts[product_id] > 1,
            no_category=not categories,
        )
        status = next(filter(issues.get, issues), "ok")
        yield product_id, entry_counts[product_id], len(categories), (
            min(categories) if len(categories) == 1 else None
        ), status


@loop
def catalog_gaps(tables):
    excluded_ids = {None, *_get_categories_by_product(tables)}
    for product_id, events in group_by(tables.event_lake, "product_id").items():
        if product_id not in excluded_ids:
            time_range = _min_max(event.event_time for event in events)
            yield product_id, len(events), len(
                plain.filter_purchases(events)
            ), plain.sum_revenue(events), *time_range


@loop
def lake_recategorize(tables):
    category_lookup = {
        product_id: min(categories)
        for product_id, categories in _get_categories_by_product(tables).items()
        if len(categories) == 1 and product_id is not None
    }
    transitions = group_by(
        tables.event_lake,
        lambda e: (e.category, category_lookup.get(e.product_id, e.category)),
    )
    return [
        (old, new, old != new, len(events), plain.sum_revenue(events))
        for (old, new), events in transitions.items()
    ]


@loop
def store_reconciliation(tables):
    sources = [(e.event_time, e) for e in tables.event_lake], [
        (parse_timestamp(d.time_text), d) for d in tables.event_documents
    ]
    by_day = [group_by(source, lambda pair: _to_date(pair[0])) for source in sources]
    for day in {*by_day[0], *by_day[1]}:
        lake, store = (
            Counter(
                (ts, e.user_id, e.event_type, e.product_id) for ts, e in source[day]
            )
            for source in by_day
        )
        revenues = (
            plain.sum_revenue(event for _, event in source[day]) for source in by_day
        )
        yield day, (lake & store).total(), (lake - store).total(), (
            store - lake
        ).total(), *revenues


def _group_events_by_user(tables) -> dict:
    valid_events = (
        event
        for event in tables.event_lake
        if event.user_id is not None and event.event_time
    )
    return group_by(sorted(valid_events, key=lambda event: event.event_time), "user_id")


@loop
def user_sessions(tables):
    for user_id, events in _group_events_by_user(tables).items():
        boundaries = [
            i
            for i, (a, b) in enumerate(pairwise(events), 1)
            if b.event_time - a.event_time > seconds(1800)
        ]
        for session in (
            events[start:stop] for start, stop in pairwise([0, *boundaries, None])
        ):
            counts = (
                len(session),
                _count_distinct(event.product_id for event in session),
                len(plain.filter_purchases(session)),
            )
            yield user_id, session[0].event_time, session[
                -1
            ].event_time, *counts, plain.sum_revenue(session)


@loop
def purchase_funnel(tables):
    stages = ("view_product", "add_to_cart", "purchase")
    stage_counts = Counter()
    for product_id, events in (
        item
        for user_events in _group_events_by_user(tables).values()
        for item in group_by(user_events, "product_id").items()
    ):
        reached_at = events[0].event_time
        for stage in stages:
            times = (event.event_time for event in events if event.event_type == stage)
            reached_at = next(
                (ts for ts in times if reached_at and ts >= reached_at), None
            )
            stage_counts[product_id, stage] += reached_at is not None
    for product_id in {product_id for product_id, _ in +stage_counts} - {None}:
        yield product_id, *(
            stage_counts[product_id, stage] for stage in stages
        ), stage_counts[product_id, stages[2]] / stage_counts[product_id, stages[0]]


@loop
def shopper_retention(tables):
    for cohort_date, cohort in group_by(
        _group_events_by_user(tables).values(),
        lambda user_events: user_events[0].event_time.date(),
    ).items():
        for day, events in group_by(
            (e for user_events in cohort for e in user_events),
            lambda e: e.event_time.date(),
        ).items():
            active_users, buyers = (
                _count_distinct(e.user_id for e in subset)
                for subset in (events, plain.filter_purchases(events))
            )
            counts = len(cohort), active_users, buyers
            yield cohort_date, (day - cohort_date).days, *counts, active_users / len(
                cohort
            ), plain.sum_revenue(events)


@loop
def late_event_audit(tables):
    payloads = (
        (message.appended_at, dict_or_empty(parse_json(message.payload)))
        for message in tables.event_log
    )
    events = [
        (appended_at, event_time, payload.get("event_type"))
        for appended_at, payload in payloads
        if (event_time := parse_timestamp(payload.get("timestamp")))
    ]
    for allowed_lateness in (10, 60, 300, 3600):
        late_event_types, max_event_time = [], None
        for _, batch in sorted(group_by(events, lambda event: event[0]).items()):
            if max_event_time:
                late_event_types += [
                    event_type
                    for _, event_time, event_type in batch
                    if floor_timestamp(event_time, 10) + seconds(10 + allowed_lateness)
                    <= max_event_time
                ]
            _, max_event_time = _min_max(
                [max_event_time, *(event_time for _, event_time, _ in batch)]
            )
        yield allowed_lateness, len(events), len(
            late_event_types
        ), late_event_types.count("purchase")


@loop
def log_offset_gaps(tables):
    for partition, messages in group_by(tables.event_log, "log_partition").items():
        for prev, curr in pairwise(deduplicate_and_sort(messages, "log_offset")):
            if missing := range(prev.log_offset + 1, curr.log_offset):
                yield partition, missing[0], missing[-1], len(
                    missing
                ), prev.appended_at, curr.appended_at


@loop
def partition_balance(tables):
    for start, messages in group_by(
        tables.event_log, lambda message: floor_timestamp(message.appended_at, 600)
    ).items():
        counts = Counter(sorted(message.log_partition for message in messages))
        ((busiest_partition, max_count),) = counts.most_common(1)
        yield start, len(messages), len(counts), busiest_partition, max_count / len(
            messages
        ), len(messages) / max_count


@loop
def price_loss_audit(tables):
    def classify_price(price) -> str:
        if type(price) in (int, float):
            return (
                "integer"
                if type(price) is int and -(2**31) <= price < 2**31
                else "other_number"
            )
        if (
            isinstance(price, str)
            and price == price.strip()
            and type(parse_json(price)) in (int, float)
        ):
            return "numeric_text"
        return "missing" if price in (None, "") else "other"

    payloads = (
        dict_or_empty(parse_json(message.payload)) for message in tables.event_log
    )
    for price_type, prices in group_by(
        (p.get("price") for p in payloads if p.get("event_type") == "purchase"),
        classify_price,
    ).items():
        amount = None if price_type in ("missing", "other") else sum(map(float, prices))
        yield price_type, len(prices), amount, (
            0.0 if price_type == "integer" else amount
        )


@loop
def upload_file_audit(tables):
    for text, files in group_by(tables.upload_files, "file_text").items():
        parsed = parse_json(text, invalid=...)
        summary = "bad_json" if parsed is ... else "not_array", None, None, None, None
        if isinstance(parsed, list):
            times = list(
                filter(
                    None,
                    (
                        parse_timestamp(dict_or_empty(element).get("timestamp"))
                        for element in parsed
                    ),
                )
            )
            summary = "ok", len(parsed), len(times), *_min_max(times)
        _, original_path = min((file.uploaded_at, file.file_path) for file in files)
        for file in files:
            yield file.file_path, *summary, (
                None
                if text is None or file.file_path == original_path
                else original_path
            )


@loop
def stream_log_rate(tables):
    windowed = [
        (m, floor_timestamp(m.appended_at, 5) + seconds(offset))
        for m in tables.event_log
        for offset in range(5, 61, 5)
    ]
    for key, pairs in group_by(
        windowed, lambda pair: (pair[0].log_partition, pair[1])
    ).items():
        yield *key, len(pairs), len(pairs) / 60, sum(
            len(message.payload or b"") for message, _ in pairs
        ) / 60


@loop
def delivery_audit(tables):
    messages = group_by(tables.event_log, "log_partition")
    deliveries = group_by(tables.deliveries, "log_partition")
    for partition in {*messages, *deliveries}:
        logged, received = (
            {row.log_offset for row in rows[partition]}
            for rows in (messages, deliveries)
        )
        skipped = sum(
            any(offset < received_offset for received_offset in received)
            for offset in logged - received
        )
        status_counts = (
            len(logged & received),
            skipped,
            len(logged - received) - skipped,
        )
        yield partition, len(logged), *status_counts, len(deliveries[partition]) - len(
            received
        ), len(received - logged)


@loop
def partition_handovers(tables):
    for partition, deliveries in group_by(tables.deliveries, "log_partition").items():
        unique_deliveries = sorted(
            {
                (delivery.received_at, delivery.log_offset, delivery.pod)
                for delivery in deliveries
            }
        )
        for (prev_ts, prev_offset, prev_pod), (ts, offset, pod) in pairwise(
            unique_deliveries
        ):
            if prev_pod != pod:
                yield partition, ts, offset, prev_pod, pod, (
                    ts - prev_ts
                ).total_seconds(), len(range(offset, prev_offset + 1))


@loop
def producer_outages(tables):
    for pod, attempts in group_by(tables.send_attempts, "pod").items():
        outage_start, failed_sends = None, 0
        for ts, sends in sorted(group_by(attempts, "attempted_at").items()):
            failures = sum(send.error_text is not None for send in sends)
            if outage_start and not failures:
                yield pod, outage_start, ts, (
                    ts - outage_start
                ).total_seconds(), failed_sends
            outage_start, failed_sends = (
                (outage_start or ts, failed_sends + failures) if failures else (None, 0)
            )
        if outage_start:
            yield pod, outage_start, None, None, failed_sends


@loop
def event_counters(tables):
    events = [
        (a.pod, "sent" if a.error_text is None else "failed", a.attempted_at)
        for a in tables.send_attempts
    ]
    events += [
        (delivery.pod, "processed", delivery.received_at)
        for delivery, _ in plain.compute_delivery_delays(tables)
    ]
    totals = Counter()
    for (pod, name, start), increase in sorted(
        Counter((*key, floor_timestamp(ts, 5)) for *key, ts in events).items()
    ):
        totals[pod, name] += increase
        yield pod, name, start + seconds(5), increase, totals[pod, name]


@loop
def metrics_export_job(tables):
    def generate_samples(pod, times, observations, series):
        observations = sorted(observations)
        for (metric, le), increment_fn in series.items():
            totals = list(
                accumulate(
                    (increment_fn(value) for _, value in observations), initial=0.0
                )
            )
            for ts in make_time_grid(
                ceil_timestamp(min(times), 5), ceil_timestamp(max(times), 5), 5
            ):
                yield pod, metric, le, ts, totals[
                    bisect_right(observations, ts, key=lambda pair: pair[0])
                ]

    for pod, attempts in group_by(tables.send_attempts, "pod").items():
        series = {
            ("events_sent_total", None): bool,
            ("events_failed_total", None): lambda sent: not sent,
        }
        sends = [
            (attempt.attempted_at, attempt.error_text is None) for attempt in attempts
        ]
        yield from generate_samples(pod, [ts for ts, _ in sends], sends, series)
    delays_by_pod = group_by(
        plain.compute_delivery_delays(tables), lambda pair: pair[0].pod
    )
    series = {
        (name, None): lambda _: 1
        for name in ("events_processed_total", "processing_delay_ms_count")
    }
    series["processing_delay_ms_sum", None] = float
    for le in "10 50 100 250 500 1000 5000 +Inf".split():
        series["processing_delay_ms_bucket", le] = (
            lambda delay, bound=float(le): delay <= bound
        )
    for pod, deliveries in group_by(tables.deliveries, "pod").items():
        delays = [
            (delivery.received_at, delay) for delivery, delay in delays_by_pod[pod]
        ]
        yield from generate_samples(
            pod, [delivery.received_at for delivery in deliveries], delays, series
        )


@loop
def consumer_offsets_job(tables):
    last_ts = max(
        [message.appended_at for message in tables.event_log]
        + [d.received_at for d in tables.deliveries]
    )
    deliveries = group_by(tables.deliveries, "log_partition")
    for partition, messages in group_by(tables.event_log, "log_partition").items():
        for ts in make_time_grid(
            ceil_timestamp(min(message.appended_at for message in messages), 5),
            ceil_timestamp(last_ts, 5),
            5,
        ):
            end_offset = max(
                message.log_offset + 1
                for message in messages
                if message.appended_at <= ts
            )
            committed_offset = max(
                (
                    d.log_offset + 1
                    for d in deliveries[partition]
                    if d.received_at <= ts
                ),
                default=-1,
            )
            lag = end_offset - committed_offset if committed_offset >= 0 else None
            yield "store-writers", "shop-events", partition, ts, end_offset, committed_offset, lag


def _lag(poll) -> int | None:
    has_committed_offset = (
        poll.committed_offset is not None and poll.committed_offset >= 0
    )
    return poll.end_offset - poll.committed_offset if has_committed_offset else None


def _group_polls_by_partition(tables) -> dict:
    partitions = group_by(tables.partition_offsets, "consumer_group topic partition_id")
    return {
        key: deduplicate_and_sort(polls, "polled_at")
        for key, polls in partitions.items()
    }


@loop
def consumer_lag(tables):
    for key, polls in group_by(
        set(tables.partition_offsets), "consumer_group topic polled_at"
    ).items():
        lags = plain.drop_missing(map(_lag, polls))
        yield *key, sum(lags) if lags else None, max(lags, default=None), len(
            lags
        ), len(polls) - len(lags)


@loop
def lag_in_seconds(tables):
    for key, polls in _group_polls_by_partition(tables).items():
        for poll in (poll for poll in polls if _lag(poll) is not None):
            first_seen = (
                next(p for p in polls if p.end_offset > poll.committed_offset)
                if _lag(poll) > 0
                else poll
            )
            yield *key, poll.polled_at, _lag(poll), (
                poll.polled_at - first_seen.polled_at
            ).total_seconds()


@loop
def stalled_partitions(tables):
    for key, polls in _group_polls_by_partition(tables).items():
        valid_polls = [poll for poll in polls if _lag(poll) is not None]
        for (is_lagging, committed_offset), (*streak,) in groupby(
            valid_polls, lambda poll: (_lag(poll) > 0, poll.committed_offset)
        ):
            start = streak[0].polled_at
            end = streak[-1].polled_at
            if is_lagging and end - start >= seconds(30):
                yield *key, start, end, len(streak), committed_offset, max(
                    map(_lag, streak)
                ), streak[-1] == valid_polls[-1]


@loop
def delay_attainment(tables):
    increments = {}
    for _, curr, increment in plain.iter_counter_increments(tables.metric_samples):
        if not curr.metric_name.endswith("bucket") or ("le", "1000") in curr.label_map:
            increments.setdefault(
                (curr.service, floor_timestamp(curr.sampled_at, 600)), Counter()
            )[curr.metric_name] += increment
    for key, totals in increments.items():
        count, *numerators = (
            totals.get(f"processing_delay_ms_{name}")
            for name in ("count", "sum", "bucket")
        )
        if count is not None:
            yield *key, count, *(
                total / count if count and total is not None else None
                for total in numerators
            )


@loop
def scrape_health(tables):
    for key, samples in group_by(tables.metric_samples, "service pod").items():
        times = sorted({sample.sampled_at for sample in samples})
        gaps = [(later - earlier).total_seconds() for earlier, later in pairwise(times)]
        increments = plain.iter_counter_increments(
            sample for sample in samples if sample.metric_name.endswith("_total")
        )
        restarts = {
            curr.sampled_at
            for prev, curr, _ in increments
            if curr.sample_value < prev.sample_value
        }
        long_gap_counts = (
            sum(gap > threshold for gap in gaps) for threshold in (7.5, 300)
        )
        yield *key, len(times), times[0], times[-1], *long_gap_counts, max(
            gaps, default=None
        ), len(restarts)


def _compute_cpu_usage(tables, get_periods) -> dict:
    """Return the CPU cores used by each consumer series, keyed by service and period."""
    usage = {}
    samples = group_by(tables.metric_samples, "metric_name")[
        "process_cpu_seconds_total"
    ]
    for prev, curr, increment in plain.iter_counter_increments(
        s for s in samples if ("job", "consumer") in s.label_map
    ):
        for period in get_periods(prev.sampled_at, curr.sampled_at):
            totals = usage.setdefault((curr.service, period), {}).setdefault(
                (curr.pod, curr.label_map), Counter()
            )
            totals.update(
                cpu=increment, wall=(curr.sampled_at - prev.sampled_at).total_seconds()
            )
    return {
        key: [totals["cpu"] / totals["wall"] for totals in series.values()]
        for key, series in usage.items()
    }


@loop
def cpu_utilization(tables):
    for key, cores in _compute_cpu_usage(
        tables, lambda _, end: [floor_timestamp(end, 60)]
    ).items():
        yield *key, len(cores), sum(cores), mean(cores) / 0.1, min(
            max(sum(cores) / 0.06, 1.0), 15.0
        )


@loop
def baseline_advice_job(tables):
    gauges = (
        s
        for s in tables.metric_samples
        if s.metric_name == "deployment_replicas" and is_finite(s.sample_value)
    )
    gauges, history = group_by(gauges, "service"), {}
    for (service, ts), cores in sorted(
        _compute_cpu_usage(
            tables,
            lambda start, end: make_time_grid(
                ceil_timestamp(end, 30), start + seconds(60), 30
            ),
        ).items()
    ):
        recent_samples = [
            (s.sampled_at, s.sample_value)
            for s in gauges[service]
            if ts - seconds(300) <= s.sampled_at <= ts
        ]
        replicas = max(int(max(recent_samples)[1]), 1) if recent_samples else 1
        recommended = next(
            (
                count
                for count in range(1, 15)
                if count >= sum(cores) / (0.1 * 0.6) - 1e-9
            ),
            15,
        )
        history.setdefault(service, []).append((ts, recommended, replicas))
        stabilized = max(
            recommendation
            for past_ts, recommendation, _ in history[service]
            if ts - past_ts < seconds(120)
        )
        scale_down_floor = (
            max(
                past_replicas
                for past_ts, _, past_replicas in history[service]
                if ts - past_ts < seconds(60)
            )
            // 2
        )
        desired = (
            min(recommended, 2 * replicas)
            if recommended >= replicas
            else min(15, replicas, max(stabilized, scale_down_floor))
        )
        yield service, ts, sum(cores), replicas, recommended, desired


def _group_ticks_by_service(tables) -> dict:
    return {
        service: deduplicate_and_sort(ticks, "tick_at")
        for service, ticks in group_by(tables.scaler_ticks, "service").items()
    }


def _filter_ticks_with_replicas(ticks: list) -> list:
    return [tick for tick in ticks if (tick.replicas or 0) >= 1]


def _run_contains_tick(run, tick) -> bool:
    is_bounded = None not in (run.started_at, run.ended_at)
    return (
        is_bounded
        and run.service == tick.service
        and run.started_at <= tick.tick_at < run.ended_at
    )


@loop
def policy_sweep(tables):
    for up_confirm, cooldown in product((1, 2, 3), (0, 60, 120)):
        recommendations = plain.advice(
            tables.scaler_ticks,
            replace(DEPLOYED_POLICY, up_confirm=up_confirm, cooldown_seconds=cooldown),
        )
        for service, rows in group_by(recommendations, lambda row: row[0]).items():
            yield service, up_confirm, cooldown, *(
                sum(row[-2] == action for row in rows) for action in ("up", "down")
            )


@loop
def scaling_flaps(tables):
    for service, ticks in _group_ticks_by_service(tables).items():
        deltas = {
            b.tick_at: b.replicas - a.replicas
            for a, b in pairwise(_filter_ticks_with_replicas(ticks))
            if a.replicas != b.replicas
        }
        flaps = sum(
            deltas[a] * deltas[b] < 0 and b - a <= seconds(120)
            for a, b in pairwise(deltas)
        )
        scale_ups = sum(delta > 0 for delta in deltas.values())
        yield service, scale_ups, len(deltas) - scale_ups, max(
            map(abs, deltas.values()), default=0
        ), flaps


@loop
def applied_scaling_job(tables):
    for service, ticks in _group_ticks_by_service(tables).items():
        for prev, curr in (
            pair
            for pair in pairwise(_filter_ticks_with_replicas(ticks))
            if pair[0].replicas != pair[1].replicas
        ):
            runs = [
                (run.started_at, run.run_id, run.scaler)
                for run in tables.experiment_runs
                if _run_contains_tick(run, prev)
            ]
            before = [
                tick
                for tick in _filter_ticks_with_replicas(ticks)
                if seconds(0) <= prev.tick_at - tick.tick_at < seconds(60)
            ]
            after = [
                tick
                for tick in _filter_ticks_with_replicas(ticks)
                if seconds(0) <= tick.tick_at - curr.tick_at < seconds(60)
            ]
            means = (
                mean(filter(is_finite, (t[i] for t in window)))
                for i in range(2, 6)
                for window in (before, after)
            )
            active_run = max(runs)[1:] if runs else (None, None)
            yield service, curr.tick_at, prev.tick_at, prev.replicas, curr.replicas, *active_run, *means


@loop
def replica_capacity_fit(tables):
    for service, ticks in _group_ticks_by_service(tables).items():
        valid_ticks = (
            tick
            for tick in _filter_ticks_with_replicas(ticks)
            if is_finite(tick.consumer_lag) and is_finite(tick.out_rate)
        )
        if saturated := [tick for tick in valid_ticks if tick.consumer_lag > 250]:
            rate_per_replica = sum(
                tick.out_rate * tick.replicas for tick in saturated
            ) / sum(tick.replicas**2 for tick in saturated)
            peak_rate = max(
                filter(is_finite, (tick.in_rate for tick in ticks)), default=None
            )
            yield service, len(saturated), rate_per_replica, peak_rate, (
                peak_rate / rate_per_replica
                if peak_rate is not None and rate_per_replica > 0
                else None
            )


def _group_ticks_by_run(tables) -> dict:
    """Group ticks by experiment run, omitting runs with no ticks."""
    ticks = _group_ticks_by_service(tables)
    ticks_by_run = {
        run: [
            tick for tick in ticks.get(run.service, []) if _run_contains_tick(run, tick)
        ]
        for run in tables.experiment_runs
    }
    return {run: run_ticks for run, run_ticks in ticks_by_run.items() if run_ticks}


def _summarize_ticks(ticks: list) -> dict:
    recovery_times, breach_start = [], None
    for tick in (tick for tick in ticks if plain.drop_missing([tick.p95_delay_ms])):
        if breach_start and tick.p95_delay_ms <= 1200:
            recovery_times.append((tick.tick_at - breach_start).total_seconds())
        breach_start = (
            (breach_start or tick.tick_at) if tick.p95_delay_ms > 1200 else None
        )
    return {
        "p95_delay_ms": mean(tick.p95_delay_ms for tick in ticks),
        "lag": mean(tick.consumer_lag for tick in ticks),
        "throughput": mean(tick.out_rate for tick in ticks),
        "replica_minutes": sum(tick.replicas or 0 for tick in ticks) / 2,
        "recovery": mean(recovery_times),
    }


@loop
def experiment_results_job(tables):
    ticks_by_run = _group_ticks_by_run(tables)
    for key, runs in group_by(ticks_by_run, "service scenario scaler").items():
        yield *key, len(runs), *map(
            mean, zip(*(_summarize_ticks(ticks_by_run[run]).values() for run in runs))
        )


@loop
def scaler_comparison(tables):
    ticks_by_run = _group_ticks_by_run(tables)
    scalers = ("baseline", "proposed")
    for scenario, runs in group_by(
        (run for run in ticks_by_run if run.scaler in scalers), "scenario"
    ).items():
        for metric in ("p95_delay_ms", "throughput", "replica_minutes"):
            baseline, proposed = (
                plain.drop_missing(
                    _summarize_ticks(ticks_by_run[r])[metric]
                    for r in runs
                    if r.scaler == s
                )
                for s in scalers
            )
            variances = [
                statistics.variance(values) / len(values)
                for values in (baseline, proposed)
                if len(values) > 1
            ]
            standard_error = sum(variances) ** 0.5 if len(variances) == 2 else None
            difference = (
                mean(proposed) - mean(baseline) if baseline and proposed else None
            )
            yield scenario, metric, len(baseline), len(proposed), mean(baseline), mean(
                proposed
            ), difference, standard_error


@loop
def run_response_curves(tables):
    def get_bucket_key(pair):
        run, tick = pair
        return (
            run.scenario,
            run.scaler,
            (tick.tick_at - run.started_at) // seconds(30) * 30,
        )

    for key, pairs in group_by(
        (
            (run, tick)
            for run, run_ticks in _group_ticks_by_run(tables).items()
            for tick in run_ticks
        ),
        get_bucket_key,
    ).items():
        runs, ticks = zip(*pairs)
        means = (
            mean(getattr(tick, metric) for tick in ticks)
            for metric in ("p95_delay_ms", "consumer_lag", "replicas")
        )
        yield *key, len(set(runs)), len(ticks), *means


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_reference_implementation(spark, data_dir, awkward_tables, name):
    # Producers in the edge-case tables are idle for days, which would generate a million five-second samples.
    tables = (
        str(data_dir / "sf0.001") if name == "metrics_export_job" else awkward_tables
    )
    expected = list(REFERENCE_QUERIES[name](plain.Tables(tables)))
    assert expected
    assert_same_rows(collect_rows(get_named_queries()[name](spark, tables)), expected)
