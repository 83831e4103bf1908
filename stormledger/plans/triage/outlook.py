"""Forecast repairs and losses for pending households from inspected households with similar scores."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expm1, isnull, when

from stormledger.functions.numeric import is_binary, is_finite, ratio
from stormledger.operators.classification import probability_bin
from stormledger.operators.joins import join_lookup
from stormledger.operators.ordering import with_totals
from stormledger.operators.regression import error_margins
from stormledger.operators.reshape import alias_columns
from stormledger.plans.tables import read_table

INTERVAL_COVERAGE = Fraction(9, 10)


def expected_repair_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the repair count and dollar loss for pending households, by disaster and state.

    Class-balanced scores overestimate the repair rate, so they are not summed. Instead, each pending case gets the
    mean inspection outcome of its score bin. There are ten equal-width bins, plus one for unscored cases. Bins with
    no inspections fall back to the global mean.
    """
    is_verified = is_binary("actual_repairs") & is_finite("actual_loss")
    outcome_aggs = {
        "visits": count_if(is_verified),
        "repairs": count_if(is_verified & (col("actual_repairs") == 1)),
        "loss": F.sum(when(is_verified, col("actual_loss")).otherwise(0.0)),
    }
    segment_stats_df = (
        read_table(spark, data_dir, "scored_cases")
        .groupBy(
            "disaster_number",
            "state",
            probability_bin("repair_probability").alias("band"),
        )
        .agg(
            count_if(isnull("actual_repairs")).alias("waiting"),
            *alias_columns(outcome_aggs),
        )
    )
    bin_totals_df = with_totals(
        segment_stats_df, ["band"], {f"band_{name}": name for name in outcome_aggs}
    )
    totals_df = with_totals(
        bin_totals_df, [], {f"all_{name}": name for name in outcome_aggs}
    )

    def estimate_total(outcome: str) -> Column:
        mean_per_case = coalesce(
            ratio(f"band_{outcome}", "band_visits"),
            ratio(f"all_{outcome}", "all_visits"),
        )
        return F.sum(col("waiting") * mean_per_case).alias(f"expected_{outcome}")

    return (
        totals_df.filter(col("waiting") > 0)
        .groupBy("disaster_number", "state")
        .agg(
            F.sum("waiting").alias("waiting"),
            estimate_total("repairs"),
            estimate_total("loss"),
        )
    )


def loss_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 90% prediction interval for each pending household's loss, conditional on it having a loss.

    Intervals are based on residuals from the same disaster, and are null until it has nine verified losses.
    """
    cases_df = read_table(spark, data_dir, "scored_cases")
    log_prediction = col("predicted_loss_log")
    margins_df = error_margins(
        cases_df,
        "actual_loss",
        "predicted_loss_log",
        ["disaster_number"],
        INTERVAL_COVERAGE,
    )
    pending_df = cases_df.filter(isnull("actual_repairs") & is_finite(log_prediction))
    return join_lookup(
        pending_df, margins_df, ["disaster_number"], match_nulls=True
    ).select(
        "case_id",
        "disaster_number",
        expm1(log_prediction).alias("predicted_loss"),
        when(log_prediction < col("margin"), 0.0)
        .otherwise(expm1(log_prediction - col("margin")))
        .alias("least_loss"),
        expm1(log_prediction + col("margin")).alias("greatest_loss"),
    )
