"""Models trained on the audit log to predict load duration and failure risk."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, inline, lit, log

from quayside.config import LOAD_TYPES
from quayside.functions.times import timestamp_ntz_lit, ten_minute_bucket
from quayside.operators.ordered import slice_hot_keys, with_running_aggregates
from quayside.operators.skew import salted_left_join
from quayside.reports.audit import HAS_FINITE_DURATION, IS_CLOSING, records
from quayside.scratch import materialise

# Knots of the piecewise linear duration model, in log10 of the row count.
_SIZE_KNOTS = (0, 3, 4, 5, 6)
# Weight of the prior, in runs, used to smooth per-source and per-system estimates.
_PRIOR_RUNS = 3
_PRIOR_FAILURE_RATE = 0.1


def predict_durations(audit: DataFrame, train_before: datetime) -> DataFrame:
    """Return actual and predicted seconds for successful runs starting at or after `train_before`.

    A load has a fixed overhead plus a per-row cost, so log duration is modelled as piecewise
    linear in log row count, with slopes per load type. Residuals are averaged per source system
    and then per source, and shrunk towards zero for groups with few runs.
    """
    has_valid_metrics = (
        f"source_count >= 0 AND execution_seconds > 0 AND {HAS_FINITE_DURATION}"
    )
    log_size = "log10(DOUBLE(source_count) + 1)"
    features = [
        *(f"greatest({log_size} - {knot}, 0)" for knot in _SIZE_KNOTS),
        *(
            f"IF(lower(load_type) = '{load_type}', {term}, 0)"
            for load_type in LOAD_TYPES
            for term in (
                "1",
                *(f"greatest({log_size} - {knot}, 0)" for knot in _SIZE_KNOTS[1:-1]),
            )
        ),
    ]
    columns = (
        "config_id",
        "source_system",
        "load_type",
        "source_count",
        "execution_seconds",
    )
    is_training = (col("start_time") < timestamp_ntz_lit(train_before)).alias(
        "is_training"
    )
    runs = materialise(
        records(
            audit, f"status = 'success' AND {has_valid_metrics}", *columns, is_training
        )
    )
    runs = runs.withColumn("label", log("execution_seconds"))

    train_df, test_df = runs.filter("is_training"), runs.filter("NOT is_training")
    prediction = _fit_linear_model(
        LinearRegression(solver="normal", regParam=1e-3), train_df, features
    )
    train_df, test_df = (df.withColumn("fit", prediction) for df in (train_df, test_df))

    # Aggregate residuals once per system and source, then derive both effects from those sums.
    residual_sums = materialise(
        train_df.groupBy("source_system", "config_id").agg(
            expr("sum(label - fit) AS residual"), count("*").alias("runs")
        )
    )
    shrinkage = f"/ (sum(runs) + {_PRIOR_RUNS})"
    system_effects = residual_sums.groupBy("source_system").agg(
        expr(f"sum(residual) {shrinkage} AS by_system")
    )
    source_effects = (
        salted_left_join(residual_sums, system_effects, "source_system")
        .groupBy("config_id")
        .agg(expr(f"sum(residual - runs * by_system) {shrinkage} AS by_source"))
    )
    with_system_effects = salted_left_join(test_df, system_effects, "source_system")
    log_seconds = "fit + coalesce(by_system, 0) + coalesce(by_source, 0)"
    return salted_left_join(
        with_system_effects, source_effects, "config_id", like=test_df
    ).selectExpr(
        "run_id",
        "config_id",
        "execution_seconds AS actual_seconds",
        f"exp(greatest(least({log_seconds}, 700), -700)) AS predicted_seconds",
    )


def predict_failures(audit: DataFrame, train_before: datetime) -> DataFrame:
    """Return the outcome and failure risk of finished runs starting at or after `train_before`.

    Failures cluster in time, and some sources are consistently unreliable. A logistic regression
    uses the source's failure rate, last outcome and time since last failure as features, each
    computed as of the run's start time.
    """
    runs = materialise(_build_run_features(audit)).withColumn(
        "label", expr("DOUBLE(failed)")
    )
    prior_failures = _PRIOR_RUNS * _PRIOR_FAILURE_RATE
    features = [
        f"(coalesce(failures, 0) + {prior_failures}D) / (coalesce(outcomes, 0) + {_PRIOR_RUNS})",
        "IF(last_failure = last_news, 1, 0)",
        "coalesce(1 / (1 + datediff(at, last_failure)), 0)",
    ]
    is_training = col("at") < timestamp_ntz_lit(train_before)
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
    log_odds = _fit_linear_model(estimator, runs.filter(is_training), features)
    return runs.filter(~is_training).select(
        "run_id",
        "config_id",
        col("at").alias("start_time"),
        "failed",
        (1 / (1 + exp(-log_odds))).alias("risk"),
    )


def _build_run_features(audit: DataFrame) -> DataFrame:
    """Build point-in-time source features for each finished run, as of its start time (`at`)."""

    def build_outcome_sql(status: str) -> str:
        """Build an outcome event timestamped at the run's end, but never before its start."""
        event = f"""struct(config_id, greatest(start_time, end_time) AS at,
                           status = 'failed' AS failed, true AS is_news)"""
        return f"max(IF(status = '{status}' AND end_time IS NOT NULL, {event}, NULL))"

    start_event = f"""IF(bool_or({IS_CLOSING}), struct(
        min(config_id) AS config_id, min(start_time) AS at,
        bool_or(status = 'failed') AS failed, false AS is_news), NULL)"""
    events = (
        audit.groupBy("run_id")
        .agg(
            expr(
                f"array({start_event}, {build_outcome_sql('success')}, {build_outcome_sql('failed')}) AS entries"
            )
        )
        .select("run_id", inline("entries"))
        .filter("at IS NOT NULL")
    )
    aggregates = {
        "outcomes": (F.sum, expr("INT(is_news)")),
        "failures": (F.sum, expr("INT(is_news AND failed)")),
        "last_news": (F.max, expr("IF(is_news, at, NULL)")),
        "last_failure": (F.max, expr("IF(is_news AND failed, at, NULL)")),
    }
    slices = slice_hot_keys(audit, ["config_id"], ten_minute_bucket("at"))
    with_features = with_running_aggregates(
        events, ["config_id"], ["at", "is_news"], slices, aggregates
    )
    return with_features.filter("NOT is_news")


def _fit_linear_model(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
) -> Column:
    """Fit a linear model of `label` and return its score as a Column (0 with no training data)."""
    if train_df.isEmpty():
        return lit(0.0)
    vector = array_to_vector(
        expr(f"array({', '.join(f'DOUBLE({f})' for f in features)})")
    )
    model = estimator.fit(train_df.select("label", vector.alias("features")))
    terms = (
        f"{float(weight)!r}D * ({f})" for weight, f in zip(model.coefficients, features)
    )
    return expr(" + ".join(terms)) + model.intercept
