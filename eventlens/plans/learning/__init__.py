"""ML queries for services and shoppers. Predictive models are trained on earlier data and applied to later data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlens.functions.times import DAY, shift
from eventlens.learning import (
    anomalies,
    flow_rank,
    forecasts,
    propensity,
    recommendations,
    regimes,
    tuning,
)
from eventlens.operators.time_range import TimeRange
from eventlens.sources.tables import read_table, read_tables


def input_rate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each service's input rate one tick ahead over the last 25% of the history."""
    return forecasts.forecast_input_rate(read_table(spark, tables_dir, "scaler_ticks"))


def sla_breach_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability of an SLA breach two ticks ahead over the last 25% of the history."""
    return forecasts.predict_breaches(read_table(spark, tables_dir, "scaler_ticks"))


def risk_weight_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current weights and thresholds alongside those that best balance breaches and replica-minutes."""
    runs, ticks = read_tables(spark, tables_dir, "experiment_runs", "scaler_ticks")
    return tuning.tune_risk_score(runs, ticks)


def telemetry_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect periods in which a pod's metrics deviate from its service's baseline."""
    return anomalies.detect_telemetry_anomalies(
        read_table(spark, tables_dir, "metric_samples")
    )


def load_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster ticks into four load regimes."""
    return regimes.cluster_load_regimes(read_table(spark, tables_dir, "scaler_ticks"))


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the purchase probability of each add-to-cart event in the last week."""
    return propensity.score_purchase_propensity(
        read_table(spark, tables_dir, "event_lake")
    )


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend ten unseen products per shopper, as of one week before the latest event."""
    lake = read_table(spark, tables_dir, "event_lake")
    cutoff = shift(TimeRange.of(lake, "event_time").end(), -7 * DAY)
    return recommendations.recommend_products(lake.where(col("event_time") <= cutoff))


def product_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank products by steady-state visit probability, based on shoppers' browsing transitions."""
    return flow_rank.product_flow_rank(read_table(spark, tables_dir, "event_lake"))
