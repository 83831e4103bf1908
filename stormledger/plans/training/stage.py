"""Model stage: train a random forest repair classifier and a boosted-tree loss regressor, with holdout evaluation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stormledger.models.boosting import BoostedTrees, BoostingSettings
from stormledger.models.forest import Forest, ForestSettings
from stormledger.operators import classification
from stormledger.operators.reshape import cross_join_summaries
from stormledger.operators.sizing import materialize
from stormledger.plans.features.matrix import (
    MODEL_INPUTS,
    report_incomplete_rows,
    prepare_training_rows,
)
from stormledger.plans.features.samples import split_by_label, split_losses
from stormledger.plans.tables import read_table
from stormledger.plans.training.evaluation import (
    CLASS_NAMES,
    build_loss_chart_data,
    loss_metrics,
)
from stormledger.session import run_concurrently
from stormledger.sources.warehouse import Warehouse

# Number of features shown in the feature importance chart.
TOP_FEATURES = 15


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for the classifier and the regressor."""

    forest: ForestSettings = ForestSettings()
    boosting: BoostingSettings = BoostingSettings()


def subset(split_df: DataFrame, subset_name: str) -> DataFrame:
    """Return the 'train' or 'test' rows of a split."""
    return split_df.filter(col("subset") == subset_name)


def train_classifier(
    df: DataFrame, settings: TrainingSettings
) -> tuple[Forest, DataFrame]:
    """Split `prepare_training_rows` output, fit the repair classifier on the training set, and return model and split."""
    split = split_by_label(df)
    train_df = subset(split.rows, "train")
    return (
        Forest.fit(
            train_df, MODEL_INPUTS, "target", settings.forest, split.train_sizes
        ),
        split.rows,
    )


def train_regressor(
    df: DataFrame, settings: TrainingSettings
) -> tuple[BoostedTrees, DataFrame]:
    """Split `prepare_training_rows` rows with a loss, fit the regressor on the training set, and return model and split."""
    split = split_losses(df)
    train_df = subset(split.rows, "train")
    train_size = sum(split.train_sizes.values())
    return (
        BoostedTrees.fit(
            train_df, MODEL_INPUTS, "rpfvl_log", settings.boosting, train_size
        ),
        split.rows,
    )


def model_stage(
    features_df: DataFrame,
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train both models concurrently, write their reports, and return a single row of holdout metrics.

    No rows are sampled out. The splits are filters on `features_df`, and each model shuffles its training rows once.
    """
    spark = warehouse.spark
    prepared_df = prepare_training_rows(features_df)

    def run_classifier() -> DataFrame:
        counts_df = report_incomplete_rows(features_df, warehouse)
        model, split_df = train_classifier(prepared_df, settings)
        eval_df = materialize(
            model.score(subset(split_df, "test")).select("target", "predicted")
        )
        eval_args = (eval_df, "target", "predicted")
        warehouse.report(
            "classification_report",
            classification.class_report(*eval_args, CLASS_NAMES),
        )
        warehouse.report(
            "confusion_matrix", classification.confusion_matrix(*eval_args)
        )
        warehouse.report(
            "feature_importance", model.importances(spark).limit(TOP_FEATURES)
        )
        test_count_df = eval_df.agg(count("*").alias("classifier_test_rows"))
        metrics_df = classification.prediction_metrics(*eval_args).select(
            "accuracy", "f1", "majority_accuracy"
        )
        return materialize(cross_join_summaries([counts_df, test_count_df, metrics_df]))

    def run_regressor() -> DataFrame:
        model, split_df = train_regressor(prepared_df, settings)
        predictions_df = model.predict(subset(split_df, "test"), "predicted_loss_log")
        eval_df = materialize(
            predictions_df.select(
                "row_id", col("rpfvl").alias("actual_loss"), "predicted_loss_log"
            )
        )
        _, metrics_df = run_concurrently(
            spark,
            [
                lambda: warehouse.report(
                    "predicted_vs_actual", build_loss_chart_data(eval_df)
                ),
                lambda: loss_metrics(eval_df),
            ],
        )
        loss_count_df = split_df.agg(count("*").alias("loss_rows"))
        return cross_join_summaries(
            [loss_count_df, metrics_df.withColumnRenamed("n", "regressor_test_rows")]
        )

    summary_df = cross_join_summaries(
        run_concurrently(spark, [run_regressor, run_classifier])
    ).select(
        *("complete_rows", "classifier_test_rows", "loss_rows", "regressor_test_rows"),
        *("accuracy", "f1", "majority_accuracy"),
        *(
            "r2_log",
            "rmse_log",
            "rmse_usd",
            "median_actual_usd",
            "median_predicted_usd",
        ),
    )
    return warehouse.report("model_scores", summary_df)


def train_and_evaluate_models(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Run the model stage on the feature table and return its metrics."""
    return model_stage(
        read_table(spark, data_dir, "ml_features"), Warehouse.scratch(spark), settings
    )
