"""Predict film revenue from budget, votes and other features with log-scale ridge regression."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    lit,
    log,
    log1p,
    struct,
    when,
    year,
)

from filmyard.functions.cells import round_estimate

RIDGE_PENALTY = 0.002
AUDIENCE_FEATURES = ("vote_count", "popularity")


def _raw_features() -> dict[str, Column]:
    """Return the feature expressions by name; missing or invalid values are null."""

    def log_transform(name: str) -> Column:
        return when(col(name) > 0, log1p(name))

    return {
        **{
            name: log_transform(name)
            for name in ("budget", "runtime", *AUDIENCE_FEATURES)
        },
        "vote_average": when(col("vote_average").between(0, 10), col("vote_average")),
        "year": year("release_date"),
        "in_collection": col("belongs_to_collection").isNotNull().cast("int"),
    }


def _summary_stats(value: Column) -> Column:
    return struct(
        F.min(value).alias("low"), avg(value).alias("mean"), F.max(value).alias("high")
    )


def _clip(value: Column, bounds: Row) -> Column:
    return (
        when(value < bounds.low, bounds.low)
        .when(value > bounds.high, bounds.high)
        .otherwise(value)
    )


def _build_features(stats: Row) -> Column:
    """Clip features to the training range, centre them and add missing-value indicators."""
    values, missing_flags = {}, {}
    for name, feature in _raw_features().items():
        if (feature_stats := stats[name]).mean is not None:
            values[name] = coalesce(
                _clip(feature, feature_stats) - feature_stats.mean, lit(0.0)
            )
            missing_flags[name] = feature.isNull().cast("double")
    # Votes and popularity matter more when the budget is missing, so add interaction terms.
    no_budget = missing_flags.get("budget", lit(1.0))
    interactions = [
        values[name] * no_budget for name in AUDIENCE_FEATURES if name in values
    ]
    return array_to_vector(
        array(*values.values(), *missing_flags.values(), *interactions)
    )


def predict_revenue(training: DataFrame, films: DataFrame) -> DataFrame:
    """Add a finite, positive ``predicted_revenue`` to cleaned catalogue rows.

    ``training`` holds rows with positive revenue. If it is empty, the prediction is one dollar.
    """
    label = log("revenue")
    columns = {**_raw_features(), "label": label}
    stats = training.agg(
        *(_summary_stats(value).alias(name) for name, value in columns.items())
    ).first()
    if stats.label.low == stats.label.high:
        return films.withColumn("predicted_revenue", exp(lit(stats.label.low or 0.0)))
    features = _build_features(stats).alias("features")
    regression = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    model = regression.fit(training.select(features, label.alias("label")))
    estimate = exp(_clip(round_estimate(col("prediction")), stats.label))
    scored = model.transform(films.select("*", features))
    return scored.select(*films.columns, estimate.alias("predicted_revenue"))
