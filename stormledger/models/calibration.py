"""Monotonic calibration of scores to probabilities using isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from stormledger.functions.numeric import is_binary
from stormledger.operators.sizing import measure


def is_valid_calibration_row(score_col: str, label_col: str) -> Column:
    """Return whether a row has a score in [0, 1] and a label of 0 or 1."""
    return coalesce(col(score_col).between(0, 1) & is_binary(label_col), lit(False))


@dataclass(frozen=True)
class Calibration:
    """The non-decreasing mapping from scores to labels that minimises squared error."""

    model: IsotonicRegressionModel

    @classmethod
    def fit(cls, df: DataFrame, score_col: str, label_col: str) -> Calibration | None:
        """Fit on rows that pass `is_valid_calibration_row`, grouped by exact score. Return None if there are none."""
        by_score = df.filter(is_valid_calibration_row(score_col, label_col)).groupBy(
            col(score_col).alias("_score")
        )
        positive_rates = measure(
            by_score.agg(avg(label_col).alias("label"), count("*").alias("weight"))
        )
        if not positive_rates.rows:
            return None
        learner = IsotonicRegression(
            featuresCol="_score", weightCol="weight", predictionCol="_calibrated"
        )
        return cls(learner.fit(positive_rates.table))

    @classmethod
    def load(cls, path: str) -> Calibration:
        """Load a saved calibration model."""
        return cls(IsotonicRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the calibration model to a new directory."""
        self.model.save(path)

    def apply(self, df: DataFrame, score_col: str, output_col: str) -> DataFrame:
        """Add the probability as `output_col`: linearly interpolated, clamped at the ends, null for invalid scores."""
        has_valid_score = col(score_col).between(0, 1)
        calibrated = self.model.transform(
            df.withColumn(
                "_score", when(has_valid_score, F.abs(score_col)).otherwise(0.0)
            )
        )
        return calibrated.select(
            *df.columns, when(has_valid_score, col("_calibrated")).alias(output_col)
        )
