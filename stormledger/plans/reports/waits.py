"""Inspection wait time and backlog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stormledger.operators.waiting import (
    build_case_intervals,
    daily_backlog,
    summarize_wait_times,
    survival_curve,
)
from stormledger.plans.tables import STATE, read_table


def inspection_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from each household's first application to its next inspection, by disaster."""
    wait_times_df = summarize_wait_times(
        _application_intervals(spark, data_dir, "disaster_number"), "disaster_number"
    )
    return wait_times_df.withColumnsRenamed(
        {"cases": "households", "closed": "visited"}
    )


def inspection_wait_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a survival curve per disaster: the fraction of households still uninspected after each day of waiting.

    Unlike the mean and median wait, this includes households not yet inspected (right-censored cases).
    """
    intervals_df = _application_intervals(spark, data_dir, "disaster_number")
    return survival_curve(intervals_df, "disaster_number").withColumnRenamed(
        "closed", "visited"
    )


def inspection_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the households that applied, were inspected and are still pending, by state and day."""
    return daily_backlog(
        _application_intervals(spark, data_dir, STATE), STATE
    ).withColumnRenamed(STATE, "state")


def _application_intervals(
    spark: SparkSession, data_dir: str, group_col: str
) -> DataFrame:
    applications_df = read_table(spark, data_dir, "intake_events").select(
        "id", col("submitted_at").alias("opened_at"), "event_id", group_col
    )
    inspections_df = read_table(spark, data_dir, "inspection_events").withColumnRenamed(
        "inspected_at", "closed_at"
    )
    return build_case_intervals(
        applications_df, inspections_df, "id", tie_break=["event_id"]
    )
