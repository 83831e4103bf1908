"""Prioritize scored households for inspection and measure the gain from that prioritization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, isnotnull, isnull, when

from stormledger.functions.numeric import is_binary, is_finite, nan_to_null, ratio
from stormledger.operators import queues
from stormledger.plans.tables import read_table

# Maximum number of top-ranked cases per ZIP code.
VISITS_PER_AREA = 10

# Default scheduling capacity.
CREWS = 20
VISITS_PER_CREW_DAY = 8


def priority_order() -> list[Column]:
    """Return the visit sort keys: highest repair probability, highest predicted loss, oldest case (unscored last)."""
    probability = when(is_finite("repair_probability"), col("repair_probability"))
    return [
        probability.desc_nulls_last(),
        nan_to_null("predicted_loss_log").desc_nulls_last(),
        asc("case_id"),
    ]


def filter_scored_pending_cases(cases: DataFrame) -> DataFrame:
    """Return the cases that are pending inspection and have a finite repair probability."""
    return cases.filter(isnull("actual_repairs") & is_finite("repair_probability"))


def triage_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priority pending cases in each ZIP code."""
    area_cols = ["state", "zip_code"]
    score_cols = ["repair_probability", "predicted_loss_log"]
    pending_df = filter_scored_pending_cases(
        read_table(spark, data_dir, "scored_cases")
    ).select("case_id", *area_cols, *score_cols)
    top_cases_df = queues.top_cases_per_area(
        pending_df, area_cols, priority_order(), VISITS_PER_AREA
    )
    return top_cases_df.select(
        "case_id", *area_cols, "priority", *score_cols, "waiting_in_area"
    )


def triage_gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative repairs and loss found per decile of visits, for risk-based and first-come ordering."""
    inspected_df = read_table(spark, data_dir, "scored_cases").filter(
        is_binary("actual_repairs")
        & is_finite("repair_probability")
        & isnotnull("registered_at")
    )
    curve_df = queues.gain_curve(
        inspected_df.select(
            "case_id",
            "registered_at",
            "repair_probability",
            "predicted_loss_log",
            "actual_repairs",
            "actual_loss",
        ),
        policies={"risk": priority_order(), "first_come": ["registered_at", "case_id"]},
        gains={
            "repairs_found": col("actual_repairs"),
            "loss_found": when(is_finite("actual_loss"), col("actual_loss")),
        },
        steps=10,
    )
    share = ratio(
        "repairs_found", F.max("repairs_found").over(Window.partitionBy("policy"))
    )
    return curve_df.select(
        "policy",
        col("step").alias("tenth"),
        "visits",
        "repairs_found",
        share.alias("repairs_share"),
        "loss_found",
    )


def inspection_schedule(
    spark: SparkSession,
    data_dir: str,
    crews: int = CREWS,
    visits_per_day: int = VISITS_PER_CREW_DAY,
) -> DataFrame:
    """Assign a day, crew and stop to every pending case, allocating crews across states each day.

    High-need cases are scheduled first, and each crew's stops are in neighbouring ZIP codes within one state.
    Unscored cases are retained and scheduled last in their state.
    """
    pending_df = (
        read_table(spark, data_dir, "scored_cases")
        .filter(isnull("actual_repairs"))
        .select(
            "case_id", "state", "zip_code", "repair_probability", "predicted_loss_log"
        )
    )
    probability = col("repair_probability")
    expected_need = when(probability.between(0, 1), probability).otherwise(0.0)
    schedule_df = queues.schedule_visits(
        pending_df,
        "state",
        "zip_code",
        priority_order(),
        expected_need,
        crews,
        visits_per_day,
    )
    return schedule_df.select("day_no", "crew", "stop", *pending_df.columns)
