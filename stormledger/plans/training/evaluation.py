"""Evaluate a scoring service by comparing its logged predictions with later inspection results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from stormledger.models.calibration import Calibration, is_valid_calibration_row
from stormledger.operators import classification, intervals, regression
from stormledger.plans.tables import INCOME, read_table
from stormledger.sources.warehouse import Warehouse

# Display names for classes 0 and 1 in reports.
CLASS_NAMES = ("No repairs", "Repairs required")

# Upper limit of the predicted vs. actual loss chart, in dollars.
CHARTED_LOSS_CEILING = 50_000

_ACTUAL = "actual_repairs"
_PREDICTED = "predicted_repairs"
_PROBABILITY = "repair_probability"


def loss_metrics(cases_df: DataFrame) -> DataFrame:
    """Compute regression metrics for `predicted_loss_log` against `actual_loss`, on the log scale and in dollars."""
    metrics_df = regression.amount_metrics(
        cases_df, "actual_loss", "predicted_loss_log"
    )
    return metrics_df.withColumnsRenamed(
        {name: f"{name}_usd" for name in ("rmse", "median_actual", "median_predicted")}
    )


def build_loss_chart_data(cases_df: DataFrame) -> DataFrame:
    """Return the cases whose `actual_loss` and `predicted_loss` are both within the chart range."""
    chart_df = regression.predicted_vs_actual(
        cases_df,
        "actual_loss",
        "predicted_loss_log",
        "predicted_loss",
        CHARTED_LOSS_CEILING,
    )
    return chart_df.drop("predicted_loss_log")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, repair-class precision, recall and F1, the majority-class baseline and ROC AUC."""
    return classification.score_metrics(
        _read_scored_cases(spark, data_dir), _ACTUAL, _PREDICTED, _PROBABILITY
    ).select(
        "n",
        "accuracy",
        col("precision_score").alias("repairs_precision"),
        col("recall_score").alias("repairs_recall"),
        col("f1").alias("repairs_f1"),
        "majority_accuracy",
        "roc_area",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages."""
    return classification.class_report(
        _read_scored_cases(spark, data_dir), _ACTUAL, _PREDICTED, CLASS_NAMES
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repair confusion matrix, both as counts and normalized by actual class."""
    return classification.confusion_matrix(
        _read_scored_cases(spark, data_dir), _ACTUAL, _PREDICTED
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and workload at every decision threshold, to help choose when to flag a home."""
    return classification.threshold_curve(
        _read_scored_cases(spark, data_dir), _ACTUAL, _PROBABILITY
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed repair rates across ten equal-width probability bins."""
    return classification.calibration_curve(
        _read_scored_cases(spark, data_dir), _ACTUAL, _PROBABILITY
    )


def model_quality_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rates by state, tenure and income missingness, to show where false negatives concentrate."""
    dimensions = {
        "state": col("state"),
        "own_rent": col("own_rent"),
        "income": when(isnull(INCOME), "missing").otherwise("reported"),
    }
    error_rates_df = classification.error_rates_by_segment(
        _read_scored_cases(spark, data_dir), _ACTUAL, _PREDICTED, dimensions
    )
    return error_rates_df.withColumnRenamed("positives", "repairs_needed")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss prediction error metrics for homes with an observed loss."""
    return loss_metrics(_read_scored_cases(spark, data_dir))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of the predicted vs. actual loss chart and the endpoint of its identity line."""
    return build_loss_chart_data(
        _read_scored_cases(spark, data_dir).select(
            "case_id", "actual_loss", "predicted_loss_log"
        )
    )


def recalibrate_repair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each case's repair probability against inspection results, preserving the score ranking."""
    cases_df = _read_scored_cases(spark, data_dir)
    output_col = "calibrated_probability"
    flagged_df = cases_df.select(
        "case_id",
        _PROBABILITY,
        is_valid_calibration_row(_PROBABILITY, _ACTUAL).alias("used_in_fit"),
    )
    if (calibrator := Calibration.fit(cases_df, _PROBABILITY, _ACTUAL)) is None:
        return flagged_df.withColumn(output_col, lit(None).cast("double"))
    model_path = Warehouse.scratch(spark).publish("models/calibration", calibrator.save)
    return Calibration.load(model_path).apply(flagged_df, _PROBABILITY, output_col)


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' key metrics with 95% confidence intervals, to separate real changes from sampling noise."""
    cases_df = _read_scored_cases(spark, data_dir)
    regression_df = intervals.regression_metric_intervals(
        cases_df, "case_id", "actual_loss", "predicted_loss_log"
    )
    classification_df = intervals.classification_metric_intervals(
        cases_df, _ACTUAL, _PREDICTED
    )
    return classification_df.union(
        regression_df.replace("rmse", "rmse_usd", ["metric"])
    )


def _read_scored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_cases")
