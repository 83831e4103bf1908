"""Model evaluation on held-out data. Independent fits run concurrently."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, isnotnull, lit

from stormledger.functions.numeric import flag, ratio
from stormledger.models.boosting import BoostedTrees, BoostingSettings
from stormledger.models.forest import Forest, ForestSettings, TrainingSet
from stormledger.operators.classification import prediction_metrics, score_metrics
from stormledger.operators.ordering import sort_report
from stormledger.operators.reshape import create_literal_df, alias_columns, union_all
from stormledger.operators.sampling import assign_folds
from stormledger.operators.sizing import collect_at_most, materialize
from stormledger.session import run_concurrently

_MAX_CONCURRENT_FITS = 3


@dataclass(frozen=True)
class Trial:
    """Configuration for one forest fit, including its holdout condition and the constants that tag its predictions."""

    tags: Mapping[str, object]
    is_held_out: Column
    inputs: Sequence[str]
    settings: ForestSettings


def run_trials(df: DataFrame, label: str, trials: Sequence[Trial]) -> DataFrame:
    """Score each trial's held-out rows, returning its tags with `actual`, `probability` and `predicted`.

    Every trial fits its own forest. Trials with the same `is_held_out` object and features share a `TrainingSet`.
    """

    def training_set_key(trial: Trial) -> tuple:
        return id(trial.is_held_out), *trial.inputs

    builders = {
        training_set_key(trial): partial(
            TrainingSet.of, df.filter(~trial.is_held_out), trial.inputs, label
        )
        for trial in trials
    }
    training_sets = dict(
        zip(
            builders,
            run_concurrently(df.sparkSession, builders.values(), _MAX_CONCURRENT_FITS),
        )
    )

    def run_trial(trial: Trial) -> DataFrame:
        forest = Forest.fit(
            training_sets[training_set_key(trial)], trial.inputs, label, trial.settings
        )
        tags = alias_columns({name: lit(value) for name, value in trial.tags.items()})
        actual = flag(col(label) == 1).alias("actual")
        scored = forest.score(df.filter(trial.is_held_out))
        return materialize(scored.select(*tags, actual, "probability", "predicted"))

    return union_all(
        run_concurrently(
            df.sparkSession,
            [partial(run_trial, trial) for trial in trials],
            _MAX_CONCURRENT_FITS,
        )
    )


def compare_input_sets(
    split_df: DataFrame,
    input_sets: Mapping[str, Sequence[str]],
    label: str,
    settings: ForestSettings,
) -> DataFrame:
    """Return `score_metrics` for one forest per `input_set`, all using the train/test split in `subset`."""
    trials = [
        Trial(
            {"input_set": name, "input_count": len(feature_cols)},
            col("subset") == "test",
            feature_cols,
            settings,
        )
        for name, feature_cols in input_sets.items()
    ]
    scored = run_trials(split_df, label, trials).withColumn(
        "input_count", col("input_count").cast("long")
    )
    return score_metrics(
        scored, "actual", "predicted", "probability", ["input_set", "input_count"]
    )


def leave_one_group_out(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
    group_col: str,
    min_share: Fraction,
    settings: ForestSettings,
) -> DataFrame:
    """For each group with at least `min_share` of the rows, evaluate a forest trained on all other rows.

    A group that contains every row leaves no training data, so its metrics are null.
    """
    row_count = df.count()
    group_stats = (
        df.filter(isnotnull(group_col))
        .groupBy(group_col)
        .agg(
            (row_count - count("*")).alias("train_rows"),
            count("*").alias("test_rows"),
            ratio(count_if(col(label) == 1), count("*")).alias("positive_rate"),
        )
        .filter(col("test_rows") >= math.ceil(min_share * row_count))
    )
    eligible_groups = collect_at_most(
        group_stats, math.floor(1 / min_share), "groups above the least share"
    )
    groups_df = create_literal_df(df.sparkSession, eligible_groups, group_stats.schema)
    holdout_values = [row[group_col] for row in eligible_groups if row.train_rows]
    trials = [
        Trial(
            {group_col: value}, col(group_col).eqNullSafe(value), feature_cols, settings
        )
        for value in holdout_values
    ]
    metric_cols = ["accuracy", "f1", "roc_area"]
    if not trials:
        return groups_df.withColumns(
            dict.fromkeys(metric_cols, lit(None).cast("double"))
        )
    metrics_df = score_metrics(
        run_trials(df, label, trials), "actual", "predicted", "probability", [group_col]
    )
    return groups_df.join(metrics_df.select(group_col, *metric_cols), group_col, "left")


def cross_validate_depths(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    label: str,
    depths: Sequence[int],
    num_folds: int,
    settings: ForestSettings,
) -> DataFrame:
    """Return cross-validated accuracy and F1 per forest `max_depth` on the same random folds, flagging the best F1."""
    in_fold = [col("fold") == fold for fold in range(num_folds)]
    trials = [
        Trial(
            {"max_depth": depth, "fold": fold},
            in_fold[fold],
            feature_cols,
            replace(settings, depth=depth),
        )
        for depth in depths
        for fold in range(num_folds)
    ]
    scored = run_trials(assign_folds(df, key, num_folds, settings.seed), label, trials)
    summary = (
        prediction_metrics(scored, "actual", "predicted", ["max_depth", "fold"])
        .groupBy(col("max_depth").cast("long").alias("max_depth"))
        .agg(
            F.sum("n").alias("tested_rows"),
            avg("accuracy").alias("mean_accuracy"),
            avg("f1").alias("mean_f1"),
            F.min("f1").alias("min_f1"),
            F.max("f1").alias("max_f1"),
        )
    )
    return _mark_best(summary, [desc("mean_f1"), col("max_depth")])


def learning_curve(
    split_df: DataFrame,
    feature_cols: Sequence[str],
    target: str,
    settings: BoostingSettings,
) -> DataFrame:
    """Fit on the 'train' `subset` and return train and test RMSE per boosting round, flagging the best test RMSE."""
    spark = split_df.sparkSession
    train, test = (
        split_df.filter(col("subset") == subset) for subset in ("train", "test")
    )
    model = BoostedTrees.fit(train, feature_cols, target, settings)
    train_rows, test_rows, *curves = run_concurrently(
        spark,
        [
            train.count,
            test.count,
            *(partial(model.error_curve, df, target) for df in (train, test)),
        ],
    )
    curve_df = create_literal_df(
        spark,
        [
            (round_no, train_rows, test_rows, *errors)
            for round_no, errors in enumerate(zip(*curves), 1)
        ],
        "round_no bigint, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double",
    )
    return _mark_best(curve_df, [col("test_rmse"), col("round_no")])


def _mark_best(report: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    ranked = sort_report(report, order_by, "is_best").withColumn(
        "is_best", col("is_best") == 1
    )
    return ranked.orderBy(report.columns[0])
