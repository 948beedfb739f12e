"""Estimates and forecasts for sizing merges, partitioning reads and scheduling nightly loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.config import Target
from quayside.jobs.common.tables import LANDING_DATE_COL, read_table
from quayside.jobs.common.warehouses import create_warehouse
from quayside.reports import estimates, forecasts

# The models are trained on runs before this timestamp and evaluated on runs after it.
TRAINING_CUTOFF = datetime(2024, 4, 4)


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-delivery and cumulative distinct transactions from each delivery's stored sketch."""
    sketch_table = create_warehouse(spark).table(
        Target("transaction_keys", schema="monitoring")
    )
    sketch_table.append(
        estimates.build_key_sketches(
            read_table(spark, data_dir, "txn_feed"), LANDING_DATE_COL, "txn_id"
        )
    )
    return estimates.estimate_key_counts(sketch_table.read(), LANDING_DATE_COL)


def approx_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate run duration percentiles per source system and load type, for setting timeouts."""
    return estimates.estimate_duration_percentiles(
        read_table(spark, data_dir, "ingest_audit")
    )


def approx_read_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bounds that split transactions into 16 even partitions by txn_id or customer_id."""
    feed_df = read_table(spark, data_dir, "txn_feed")
    return estimates.estimate_partition_bounds(
        feed_df, ["txn_id", "customer_id"], ranges=16
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the transactions that may skew a join or indicate a placeholder value."""
    feed_df = read_table(spark, data_dir, "txn_feed")
    return estimates.find_hot_keys(feed_df, ["txn_id", "customer_id", "product_id"])


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual durations for the last week's loads."""
    return forecasts.predict_durations(
        read_table(spark, data_dir, "ingest_audit"), TRAINING_CUTOFF
    )


def run_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted failure risk and actual outcomes for the last week's runs."""
    return forecasts.predict_failures(
        read_table(spark, data_dir, "ingest_audit"), TRAINING_CUTOFF
    )
