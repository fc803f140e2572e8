"""Evaluate models on held-out data, compare them with simple baselines, and check for temporal data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, nullif, when

from eventlens import schemas
from eventlens.learning.anomalies import detect_telemetry_anomalies
from eventlens.learning.flow_rank import product_flow_rank
from eventlens.learning.forecasts import forecast_input_rate, predict_breaches
from eventlens.learning.linear import fit_least_squares, fit_probability
from eventlens.learning.propensity import score_purchase_propensity
from eventlens.learning.recommendations import recommend_products
from eventlens.learning.regimes import cluster_load_regimes
from eventlens.learning.tuning import tune_risk_score
from eventlens.plans import learning
from eventlens.sources.tables import read_table
from tests.builders import (
    NAN,
    timestamp_at,
    make_df,
    make_lake_row,
    collect_rows,
    sample,
    make_tick_row,
)
from tests.comparison import assert_same_rows, fetch_sql_rows

TICKS_CTE = """
WITH ticks AS (
    SELECT DISTINCT *,
        4 * epoch_us(tick_at) > epoch_us(min(tick_at) OVER ()) + 3 * epoch_us(max(tick_at) OVER ()) AS late
    FROM scaler_ticks
)
"""
EVENTS_CTE = """
WITH events AS (
    SELECT *, max(event_time) OVER () AS latest FROM event_lake
    QUALIFY user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
)
"""


def _mean_squared_error(predicted, actual) -> float:
    return float(
        np.mean((np.array(predicted, dtype=float) - np.array(actual, dtype=float)) ** 2)
    )


def _replace_values_from(df, time_col: str, cutoff, **replacements):
    """Replace the values of the given columns in rows at or after ``cutoff``."""
    is_future = col(time_col) >= cutoff
    return df.withColumns(
        {
            name: when(is_future, value).otherwise(col(name))
            for name, value in replacements.items()
        }
    )


def test_forecasts_cover_holdout_period_and_beat_naive_baseline(spark, any_tables):
    rows = collect_rows(learning.input_rate_forecast(spark, any_tables))
    expected_sql = """
        SELECT service, tick_at, in_rate, lag(in_rate) OVER (PARTITION BY service ORDER BY tick_at) AS previous
        FROM ticks WHERE isfinite(in_rate) QUALIFY late AND previous IS NOT NULL
    """
    assert_same_rows(
        [row[:-1] for row in rows], fetch_sql_rows(TICKS_CTE + expected_sql, any_tables)
    )
    _, _, actual, previous, forecast = zip(*rows)
    assert all(0 <= rate < math.inf for rate in forecast)
    assert _mean_squared_error(forecast, actual) < 0.85 * _mean_squared_error(
        previous, actual
    )


def test_forecast_has_no_leakage_from_current_or_future_ticks(spark, tables):
    ticks_df = read_table(spark, tables, "scaler_ticks")
    before = sorted(
        collect_rows(
            forecast_input_rate(ticks_df), "tick_at", "service", "forecast_rate"
        )
    )
    perturbed_df = _replace_values_from(
        ticks_df, "tick_at", before[500][0], in_rate=999.0
    ).repartition(3)
    after = sorted(
        collect_rows(
            forecast_input_rate(perturbed_df), "tick_at", "service", "forecast_rate"
        )
    )
    assert after[:501] == before[:501] and after != before


def test_breach_labels_use_a_horizon_of_two_measured_ticks(spark, any_tables):
    rows = collect_rows(learning.sla_breach_prediction(spark, any_tables))
    expected_sql = """
        SELECT service, tick_at, lead(p95_delay_ms, 2) OVER (PARTITION BY service ORDER BY tick_at) > 1200 AS breached
        FROM ticks WHERE isfinite(p95_delay_ms) QUALIFY late AND breached IS NOT NULL
    """
    assert_same_rows(
        [row[:-1] for row in rows], fetch_sql_rows(TICKS_CTE + expected_sql, any_tables)
    )
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_breach_predictions_beat_baselines_without_temporal_leakage(spark, tables):
    ticks_df = read_table(spark, tables, "scaler_ticks")
    predictions_df = predict_breaches(ticks_df).join(
        ticks_df.distinct(), ["service", "tick_at"]
    )
    rows = sorted(
        collect_rows(
            predictions_df,
            "tick_at",
            "service",
            "probability",
            "breached",
            "p95_delay_ms",
        )
    )
    _, _, probability, breached, p95 = zip(*rows)
    baseline_mse = min(
        _mean_squared_error(np.array(p95) > 1200, breached),
        _mean_squared_error(np.mean(breached), breached),
    )
    assert _mean_squared_error(probability, breached) < 0.8 * baseline_mse

    cutoff = rows[500][0] + timedelta(microseconds=1)
    perturbed_df = _replace_values_from(
        ticks_df, "tick_at", cutoff, p95_delay_ms=5000.0, consumer_lag=1e4, in_rate=0.0
    )
    after = sorted(
        collect_rows(
            predict_breaches(perturbed_df), "tick_at", "service", "probability"
        )
    )
    assert after[:501] == [row[:3] for row in rows[:501]]


def test_linear_models_fit_a_tiny_training_set(spark):
    train_df = spark.range(4)
    features = [col("id"), col("id") % 2, lit(1), col("id") * 2, -col("id")]
    prediction_col = fit_least_squares(
        train_df, features, 3 * col("id") + 1, fallback=lit(0.0)
    )
    fitted, probabilities = zip(
        *train_df.select(
            prediction_col, fit_probability(train_df, features, col("id") >= 2)
        ).collect()
    )
    assert fitted == pytest.approx([1, 4, 7, 10], abs=0.05)
    assert max(probabilities[:2]) < 0.5 < min(probabilities[2:])


def test_tuned_settings_cost_less_on_held_out_runs(spark, tables):
    cost = {
        row[:2]: row[2]
        for row in collect_rows(
            learning.risk_weight_tuning(spark, tables), "settings", "part", "cost"
        )
    }
    assert cost["tuned", "training"] < cost["current", "training"]
    assert cost["tuned", "held_out"] < cost["current", "held_out"]


def test_tuning_finds_the_leading_indicator_of_breaches(spark):
    rng = random.Random(2)
    lags = [rng.choice([0.0, 0.0, 200.0]) for _ in range(400)]
    ticks = [
        make_tick_row(30 * n, lag, 4000.0 if lags[n - 2] else 100.0, None, NAN, 5)
        for n, lag in enumerate(lags)
    ]
    runs = [
        (
            n,
            "shop",
            None,
            None,
            timestamp_at(600 * n),
            timestamp_at(600 * n + 600),
            None,
        )
        for n in range(20)
    ]
    results_df = tune_risk_score(
        make_df(spark, schemas.RUNS_SCHEMA, runs),
        make_df(spark, schemas.TICKS_SCHEMA, ticks * 2),
    )
    held_out = {
        row.settings: row for row in results_df.where("part = 'held_out'").collect()
    }
    assert held_out["tuned"].breach_minutes == 0 < held_out["current"].breach_minutes
    assert held_out["tuned"].lag_weight > held_out["tuned"].delay_weight


def test_detects_injected_anomalies_and_ignores_jitter_and_counter_resets(spark):
    rng = random.Random(4)
    rows = [sample(0, None, service="silent")]
    injected_rates = {("b", 10): 80, ("b", 11): 80, ("b", 12): 80, ("c", 20): 0}
    for pod in "abc":
        total = 0.0
        for second in range(0, 30 * 60, 5):
            total = (0.0 if second == 300 else total) + 5 * injected_rates.get(
                (pod, second // 60), rng.uniform(8, 12)
            )
            rows += [
                sample(second, total, pod=pod),
                sample(second, rng.choice([total, NAN]), pod=pod),
            ]
    anomalies_df = detect_telemetry_anomalies(
        make_df(spark, schemas.SAMPLES_SCHEMA, rows)
    )
    assert_same_rows(
        collect_rows(
            anomalies_df, "pod", "signal", "direction", "started_at", "ended_at"
        ),
        [
            ("b", "events_sent_rate", "above", timestamp_at(600), timestamp_at(780)),
            ("c", "events_sent_rate", "below", timestamp_at(1200), timestamp_at(1260)),
        ],
    )


def test_service_with_short_history_uses_pooled_baseline(spark):
    steady_samples = [sample(second, 10.0 * second) for second in range(0, 1800, 5)]
    new_service_samples = [
        sample(second, 900.0 * second, service="new") for second in range(0, 180, 5)
    ]
    anomalies_df = detect_telemetry_anomalies(
        make_df(spark, schemas.SAMPLES_SCHEMA, steady_samples + new_service_samples)
    )
    assert collect_rows(anomalies_df, "service", "norm", "direction", "minutes") == [
        ("new", "pooled", "above", 3)
    ]


def test_regimes_converge_for_a_low_load_service(spark):
    delays = np.random.default_rng(3).lognormal(2.2, 0.02, 2_000)
    ticks_df = make_df(
        spark,
        schemas.TICKS_SCHEMA,
        [make_tick_row(30 * n, p95=delay) for n, delay in enumerate(delays)],
    )
    regimes = np.array(
        [
            regime
            for _, regime in sorted(
                collect_rows(cluster_load_regimes(ticks_df), "tick_at", "regime")
            )
        ]
    )
    centroids = np.array([delays[regimes == regime].mean() for regime in range(4)])
    assert np.mean(abs(delays[:, None] - centroids).argmin(axis=1) == regimes) >= 0.995


def test_regime_centroids_converge_to_cluster_means(spark, any_tables):
    features_sql = """
        SELECT service, tick_at, ln(1 + greatest(consumer_lag, 0) / 250) AS x, p95_delay_ms / 1200 AS y,
            coalesce(nullif(replicas, 0), 1) / 15 AS z
        FROM ticks WHERE isfinite(consumer_lag) AND isfinite(p95_delay_ms)
    """
    expected = sorted(fetch_sql_rows(TICKS_CTE + features_sql, any_tables))
    rows = sorted(collect_rows(learning.load_regimes(spark, any_tables)))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    points = np.array([row[2:] for row in expected])
    regimes = np.array([row[2] for row in rows])
    assert set(regimes) == {0, 1, 2, 3}
    centroids = np.array(
        [points[regimes == regime].mean(axis=0) for regime in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row[3] for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), regimes], abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == regimes) >= 0.995


@pytest.mark.parametrize(
    "sizes, regimes", [([1, 2, 3, 4], 4), ([1, 9], 2), ([None, 0], 1)]
)
def test_rare_points_form_separate_regimes(spark, sizes, regimes):
    ticks = [
        make_tick_row(30 * n, replicas=replicas)
        for n, replicas in enumerate([1] * 500 + sizes)
    ]
    rows = collect_rows(
        cluster_load_regimes(make_df(spark, schemas.TICKS_SCHEMA, ticks)),
        "regime",
        "distance",
    )
    assert {regime for regime, _ in rows} == set(range(regimes))
    assert max(distance for _, distance in rows) < 1e-9


def test_propensity_covers_last_week_carts_with_complete_conversion_windows(
    spark, any_tables
):
    rows = collect_rows(learning.purchase_propensity(spark, any_tables))
    expected_sql = """
        SELECT DISTINCT user_id, product_id, event_time, EXISTS (
            SELECT 1 FROM events p
            WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
                AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 30 MINUTES
        ) AS purchased
        FROM events c
        WHERE event_type = 'add_to_cart' AND event_time > latest - INTERVAL 7 DAYS
            AND event_time <= latest - INTERVAL 30 MINUTES
    """
    assert_same_rows(
        [row[:-1] for row in rows],
        fetch_sql_rows(EVENTS_CTE + expected_sql, any_tables),
    )
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_propensity_ranks_purchased_carts_higher_without_label_leakage(spark, tables):
    lake_df = read_table(spark, tables, "event_lake")
    columns = ("carted_at", "user_id", "product_id", "probability")
    rows = sorted(
        collect_rows(score_purchase_propensity(lake_df), *columns, "purchased")
    )
    ranks = pd.Series([row[3] for row in rows]).rank()
    purchased = np.array([row[4] for row in rows])
    roc_auc = (ranks[purchased].mean() - (purchased.sum() + 1) / 2) / (~purchased).sum()
    assert roc_auc > 0.65

    masked_df = _replace_values_from(
        lake_df,
        "event_time",
        rows[0][0],
        event_type=nullif("event_type", lit("purchase")),
    )
    assert sorted(collect_rows(score_purchase_propensity(masked_df), *columns)) == [
        row[:4] for row in rows
    ]


def test_recommendations_get_more_hits_than_popularity_baseline(spark, tables):
    seen_by_user, held_out = defaultdict(set), set()
    sql = "SELECT user_id, product_id, event_time <= latest - INTERVAL 7 DAYS AS known FROM events"
    for user, product, is_training in fetch_sql_rows(EVENTS_CTE + sql, tables):
        if is_training:
            seen_by_user[user].add(product)
        else:
            held_out.add((user, product))
    popularity = Counter(
        product for products in seen_by_user.values() for product in products
    )
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline = {
        (user, p)
        for user in seen_by_user
        for p in [p for p in ranked_products if p not in seen_by_user[user]][:10]
    }

    recommended = set(
        collect_rows(
            learning.product_recommendations(spark, tables), "user_id", "product_id"
        )
    )
    assert Counter(user for user, _ in recommended) == dict.fromkeys(seen_by_user, 10)
    assert all(
        product in popularity and product not in seen_by_user[user]
        for user, product in recommended
    )
    assert len(recommended & held_out) > 1.5 * len(baseline & held_out)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(6)
    category = {f"P{i}": rng.choice(["Books", "crowd", "", None]) for i in range(40)}
    seen_by_user = {
        f"U{i}": set(rng.sample(list(category), rng.choice([1, 3, 8, 35])))
        for i in range(30)
    }
    seen_by_user["crawler"] = set(category)
    events = [
        make_lake_row(user, None, product, 0, None, category[product])
        for user in seen_by_user
        for product in seen_by_user[user]
    ]
    recommendations_df = recommend_products(
        make_df(spark, schemas.LAKE_SCHEMA, [*events, *events[::3], (None,) * 6])
    )

    popularity = Counter(
        product for products in seen_by_user.values() for product in products
    )
    category_popularity = Counter(
        category[product] for product in popularity.elements()
    )

    def compute_score(user: str, product: str) -> float:
        affinity = (
            sum(category[other] == category[product] for other in seen_by_user[user])
            / category_popularity[category[product]]
        )
        return (
            popularity[product]
            * (affinity + 3 / popularity.total())
            / (len(seen_by_user[user]) + 3)
        )

    rows = collect_rows(recommendations_df)
    assert all(
        product not in seen_by_user[user]
        and math.isclose(score, compute_score(user, product))
        for user, _, product, score in rows
    )
    top_scores = {
        user: sorted(
            (compute_score(user, p) for p in category.keys() - seen_by_user[user]),
            reverse=True,
        )[:10]
        for user in seen_by_user
    }
    expected = [
        (user, rank, score)
        for user in seen_by_user
        for rank, score in enumerate(top_scores[user], 1)
    ]
    assert_same_rows([(user, rank, score) for user, rank, _, score in rows], expected)
    assert len({(user, product) for user, _, product, _ in rows}) == len(rows)


def test_flow_ranks_match_exact_pagerank_solution(spark, any_tables):
    views_sql = """
        SELECT product_id, CASE WHEN event_time <= lag(event_time) OVER visit + INTERVAL 30 MINUTES
            THEN nullif(lag(product_id) OVER visit, product_id) END AS source
        FROM (SELECT DISTINCT user_id, event_time, product_id FROM events WHERE event_type = 'view_product')
        WINDOW visit AS (PARTITION BY user_id ORDER BY event_time, product_id)
    """
    views = fetch_sql_rows(EVENTS_CTE + views_sql, any_tables)
    index = {
        product: i
        for i, product in enumerate(sorted({product for product, _ in views}))
    }
    transitions = np.zeros((len(index), len(index)))
    for target, source in views:
        if source is not None:
            transitions[index[target], index[source]] += 1
    raw_ranks = np.linalg.solve(
        np.eye(len(index))
        - 0.85 * transitions / np.maximum(transitions.sum(axis=0), 1),
        np.ones(len(index)),
    )

    rows = sorted(collect_rows(learning.product_flow_rank(spark, any_tables)))
    assert [row[:3] for row in rows] == list(
        zip(index, transitions.sum(axis=1), transitions.sum(axis=0))
    )
    assert [row[3] for row in rows] == pytest.approx(
        raw_ranks / raw_ranks.sum(), rel=1e-7
    )


def test_flow_rank_is_uniform_without_transitions(spark):
    lake_df = make_df(
        spark,
        schemas.LAKE_SCHEMA,
        [make_lake_row(name, "view_product", name, 0) for name in ("hub", "")],
    )
    assert_same_rows(
        collect_rows(product_flow_rank(lake_df)), [("hub", 0, 0, 0.5), ("", 0, 0, 0.5)]
    )
