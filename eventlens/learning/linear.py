"""Linear models as column expressions, so that scoring is plain arithmetic in the JVM."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from eventlens.session import cached

REGULARIZATION = 1e-3


def fit_least_squares(
    examples: DataFrame, features: Sequence[Column], label: Column, fallback: Column
) -> Column:
    """Fit a ridge regression and return its prediction, or ``fallback`` if there are fewer than two distinct labels."""
    with cached(_to_training_data(examples, features, label)) as training_data:
        if not _has_multiple_labels(training_data):
            return fallback
        return _linear_predictor(
            LinearRegression(solver="normal", regParam=REGULARIZATION).fit(
                training_data
            ),
            features,
        )


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return P(``label``), or the smoothed positive rate if either class is missing."""
    with cached(_to_training_data(examples, features, label)) as training_data:
        if not _has_multiple_labels(training_data):
            return lit(
                training_data.agg(
                    (count_if(col("label") > 0) + 1) / (count("*") + 2)
                ).first()[0]
            )
        # With few features, this solver (IRLS) converges in a few passes, whereas gradient methods need dozens.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARIZATION, tol=1e-4
        ).fit(training_data)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _to_training_data(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _has_multiple_labels(training_data: DataFrame) -> bool:
    return bool(training_data.agg(F.min("label") < F.max("label")).first()[0])


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    # Round the coefficients for deterministic output: their last digits depend on task completion order.
    intercept, *weights = (
        float(f"{weight:.5g}") for weight in (model.intercept, *model.coefficients)
    )
    return sum(
        (weight * feature.cast("double") for weight, feature in zip(weights, features)),
        lit(intercept),
    )
