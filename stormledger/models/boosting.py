"""Gradient-boosted regression trees."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stormledger.functions.numeric import is_finite
from stormledger.models.inputs import FEATURES, feature_vector, repartition_for_training

_MIN_ROWS_PER_TASK = 4_000


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. `row_share` is the subsampling rate. `learning_rate` scales all trees but the first."""

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    row_share: float = 0.8
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted gradient-boosted model and its ordered feature column names."""

    model: GBTRegressionModel
    inputs: Sequence[str]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        feature_cols: Sequence[str],
        target: str,
        settings: BoostingSettings = BoostingSettings(),
        row_count: int | None = None,
    ) -> BoostedTrees:
        """Fit with squared-error loss on the rows with a finite `target`. Pass `row_count` to skip counting them."""
        valid_df = train.filter(is_finite(target))
        if row_count is None:
            row_count = valid_df.count()
        if not row_count:
            raise ValueError(f"There are no rows with a {target} to learn from.")
        learner = GBTRegressor(
            featuresCol=FEATURES,
            predictionCol="_estimate",
            lossType="squared",
            maxIter=settings.trees,
            maxDepth=settings.depth,
            # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
            stepSize=settings.learning_rate / 2,
            subsamplingRate=settings.row_share,
            seed=settings.seed,
        )
        examples = _select_features_and_label(
            repartition_for_training(
                valid_df, [*feature_cols, target], row_count, _MIN_ROWS_PER_TASK
            ),
            feature_cols,
            target,
        )
        return cls(learner.fit(examples), tuple(feature_cols))

    @classmethod
    def load(cls, path: str, feature_cols: Sequence[str]) -> BoostedTrees:
        """Load a saved model. `feature_cols` must match the columns it was trained on."""
        return cls(GBTRegressionModel.load(path), tuple(feature_cols))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.model.save(path)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction as `output_col`. Also supports streaming DataFrames."""
        scored = self.model.transform(
            df.withColumn(FEATURES, feature_vector(self.inputs))
        )
        return scored.select(*df.columns, col("_estimate").alias(output_col))

    def error_curve(self, df: DataFrame, target: str) -> list[float]:
        """Return the RMSE after each boosting iteration, computed in one pass over `df`."""
        examples = _select_features_and_label(
            df.filter(is_finite(target)), self.inputs, target
        )
        return [
            math.sqrt(mse)
            for mse in self.model.evaluateEachIteration(examples, "squared")
        ]


def _select_features_and_label(
    df: DataFrame, feature_cols: Sequence[str], target: str
) -> DataFrame:
    return df.select(
        feature_vector(feature_cols).alias(FEATURES), col(target).alias("label")
    )
