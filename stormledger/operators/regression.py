"""Regression metrics that evaluate predictions of ln(1 + amount) against actual amounts.

Only rows with a finite, positive amount and a finite prediction are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    log1p,
    sqrt,
    var_pop,
    when,
)

from stormledger.functions.numeric import is_finite, ratio
from stormledger.operators.medians import group_medians
from stormledger.operators.ordering import with_running_totals
from stormledger.operators.reshape import explode_records, cross_join_summaries


def amount_metrics(df: DataFrame, actual_col: str, predicted_log_col: str) -> DataFrame:
    """Return one row with RMSE and R squared on the log scale, and RMSE and exact medians on the original scale."""
    predictions_df = with_prediction(df, actual_col, predicted_log_col, "_predicted")
    actual_log = log1p(actual_col)
    mse_log = avg((actual_log - col(predicted_log_col)) ** 2)
    has_variance = F.min(actual_log) < F.max(actual_log)
    metrics_df = predictions_df.agg(
        count("*").alias("n"),
        sqrt(mse_log).alias("rmse_log"),
        when(has_variance, 1 - ratio(mse_log, var_pop(actual_log))).alias("r2_log"),
        sqrt(avg((col(actual_col) - col("_predicted")) ** 2)).alias("rmse"),
    )
    median_inputs = {
        "median_actual": col(actual_col).cast("double"),
        "median_predicted": col("_predicted"),
    }
    amounts_df = predictions_df.select(
        explode_records(
            {"side": name, "amount": amount} for name, amount in median_inputs.items()
        )
    )
    medians_df = (
        group_medians(amounts_df, ["side"], "amount")
        .groupBy()
        .pivot("side", list(median_inputs))
        .max("median")
    )
    return cross_join_summaries([metrics_df, medians_df])


def predicted_vs_actual(
    df: DataFrame,
    actual_col: str,
    predicted_log_col: str,
    output_col: str,
    upper_bound: float,
) -> DataFrame:
    """Return rows whose actual amount and prediction, added as `output_col`, are both below `upper_bound`.

    `diagonal_end` is the maximum of those values, used as the endpoint of a chart's y = x reference line.
    """
    row_max = greatest(actual_col, output_col)
    filtered_df = with_prediction(df, actual_col, predicted_log_col, output_col).filter(
        row_max < upper_bound
    )
    return filtered_df.withColumn(
        "diagonal_end", filtered_df.agg(F.max(row_max)).scalar()
    )


def error_margins(
    df: DataFrame,
    actual_col: str,
    predicted_log_col: str,
    group_by: Sequence[str],
    coverage: Fraction,
) -> DataFrame:
    """Return each group's log-scale `margin`, the half-width of a prediction interval with the given `coverage`.

    Uses split conformal prediction: of a group's n absolute residuals, the margin is the one at rank
    ceil(`coverage` * (n + 1)). Groups with too few residuals to reach that rank are omitted.
    """
    abs_residual = F.abs(log1p(actual_col) - col(predicted_log_col)).alias("margin")
    counts_df = (
        with_prediction(df, actual_col, predicted_log_col, "_predicted")
        .groupBy(*group_by, abs_residual)
        .count()
    )
    cumulative_df = with_running_totals(
        counts_df,
        group_by,
        ["margin"],
        running={"_up_to": "count"},
        totals={"_all": "count"},
    )
    meets_coverage = (
        col("_up_to") * coverage.denominator >= (col("_all") + 1) * coverage.numerator
    )
    return (
        cumulative_df.filter(meets_coverage)
        .groupBy(*group_by)
        .agg(F.min("margin").alias("margin"))
    )


def with_prediction(
    df: DataFrame, actual_col: str, predicted_log_col: str, output_col: str
) -> DataFrame:
    """Filter to rows valid for evaluation and add the prediction on the original scale as `output_col`."""
    is_valid = (
        (col(actual_col) > 0) & is_finite(actual_col) & is_finite(predicted_log_col)
    )
    return df.filter(is_valid).withColumn(output_col, expm1(predicted_log_col))
