"""Evaluation metrics for binary predictions and their scores.

They accept any DataFrame of labels and predictions. Rows in which either is not 0 or 1 are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from stormledger.functions.numeric import is_binary, is_finite, ratio, ratio_or_zero
from stormledger.operators.joins import join_aggregates
from stormledger.operators.ordering import with_running_totals, with_totals
from stormledger.operators.reshape import (
    explode_records,
    explode_segments,
    alias_columns,
    union_all,
)

# Output columns of `confusion_counts`, keyed by (actual, predicted) class.
_CONFUSION_CELLS = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}


def confusion_counts(
    df: DataFrame, actual: str, predicted: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count `n` and the confusion matrix counts `tn`, `fp`, `fn` and `tp` per group."""
    count_exprs = {
        name: count_if((col(actual) == y_true) & (col(predicted) == y_pred))
        for (y_true, y_pred), name in _CONFUSION_CELLS.items()
    }
    valid_df = df.filter(is_binary(actual) & is_binary(predicted))
    return valid_df.groupBy(*group_by).agg(
        count("*").alias("n"), *alias_columns(count_exprs)
    )


def prediction_metrics(
    df: DataFrame, actual: str, predicted: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, positive-class precision, recall and F1, and the majority-class baseline per group."""
    positives = col("tp") + col("fn")
    scores = _class_scores(1)
    return confusion_counts(df, actual, predicted, group_by).select(
        *group_by,
        "n",
        positives.alias("positives"),
        ratio(col("tp") + col("tn"), "n").alias("accuracy"),
        *alias_columns(scores),
        ratio(greatest(positives, col("n") - positives), "n").alias(
            "majority_accuracy"
        ),
    )


def score_metrics(
    df: DataFrame, actual: str, predicted: str, score: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `prediction_metrics` and `roc_area` over the same rows. Scans `df` twice."""
    metrics_df = prediction_metrics(df, actual, predicted, group_by)
    auc_df = roc_area(df.filter(is_binary(predicted)), actual, score, group_by)
    return (
        join_aggregates(metrics_df, auc_df, group_by)
        if group_by
        else metrics_df.withColumn("roc_area", auc_df.scalar())
    )


def roc_area(
    df: DataFrame, actual: str, score: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The result is null unless both classes are present."""
    counts_df = _counts_per_score(df, actual, score, group_by)
    cumulative_df = with_running_totals(
        counts_df, group_by, [score], running={"_negatives_up_to": "negatives"}
    )
    u_statistic = F.sum(
        col("positives") * (col("_negatives_up_to") - col("negatives") / 2.0)
    )
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative_df.groupBy(*group_by).agg(
        ratio(u_statistic, num_pairs).alias("roc_area")
    )


def class_report(
    df: DataFrame, actual: str, predicted: str, class_names: tuple[str, str]
) -> DataFrame:
    """Report precision, recall, F1 and support per class, followed by accuracy and macro and weighted averages."""
    scores = [_class_scores(label) for label in (0, 1)]
    supports = [
        _confusion_cell(label, 0) + _confusion_cell(label, 1) for label in (0, 1)
    ]
    scores_by_metric = {
        metric: (scores[0][metric], scores[1][metric]) for metric in scores[0]
    }
    null_score = lit(None).cast("double")
    summary = {
        "accuracy": dict.fromkeys(scores_by_metric, null_score)
        | {"f1": ratio_or_zero(col("tp") + col("tn"), "n")},
        "macro avg": {
            metric: (neg + pos) / 2 for metric, (neg, pos) in scores_by_metric.items()
        },
        "weighted avg": {
            metric: ratio_or_zero(neg * supports[0] + pos * supports[1], "n")
            for metric, (neg, pos) in scores_by_metric.items()
        },
    }
    records = [
        {"entry": name, **metrics, "support": support}
        for name, metrics, support in zip(class_names, scores, supports)
    ]
    records += [
        {"entry": name, **metrics, "support": col("n")}
        for name, metrics in summary.items()
    ]
    return confusion_counts(df, actual, predicted).select(explode_records(records))


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return all four (actual, predicted) pairs, each with its count `n` and its share of the actual class."""
    return confusion_counts(df, actual, predicted).select(
        explode_records(
            {
                actual: lit(y_true).cast("long"),
                predicted: lit(y_pred).cast("long"),
                "n": _confusion_cell(y_true, y_pred),
                "share_of_actual": ratio_or_zero(
                    _confusion_cell(y_true, y_pred),
                    _confusion_cell(y_true, 0) + _confusion_cell(y_true, 1),
                ),
            }
            for y_true, y_pred in _CONFUSION_CELLS
        )
    )


def threshold_curve(df: DataFrame, actual: str, score: str) -> DataFrame:
    """Compute metrics using each distinct score as an inclusive threshold, and flag the one with the best F1."""
    cumulative_df = with_running_totals(
        _counts_per_score(df, actual, score, []),
        [],
        [desc(score)],
        running={
            "flagged": col("positives") + col("negatives"),
            "true_positives": "positives",
        },
        totals={"_all_positives": "positives", "_all_negatives": "negatives"},
    )
    predicted_positives = col("flagged")
    true_positives = col("true_positives")
    curve_df = cumulative_df.select(
        col(score).alias("threshold"),
        predicted_positives,
        true_positives,
        ratio_or_zero(true_positives, predicted_positives).alias("precision_score"),
        ratio_or_zero(true_positives, "_all_positives").alias("recall_score"),
        ratio_or_zero(predicted_positives - true_positives, "_all_negatives").alias(
            "false_positive_rate"
        ),
        ratio_or_zero(
            2 * true_positives, predicted_positives + col("_all_positives")
        ).alias("f1"),
    )
    best_threshold = curve_df.agg(
        F.max(struct("f1", "threshold"))["threshold"]
    ).scalar()
    return curve_df.withColumn("is_best", col("threshold") == best_threshold)


def probability_bin(probability: str, bins: int = 10) -> Column:
    """Return the probability's zero-based index among `bins` equal-width bins, or null if it is not in [0, 1]."""
    probability_col = col(probability)
    return when(
        probability_col.between(0, 1),
        least(floor(probability_col * bins), lit(bins - 1)),
    )


def calibration_curve(
    df: DataFrame, actual: str, probability: str, bins: int = 10
) -> DataFrame:
    """Compute the mean probability, observed rate and Brier score per equal-width bin, including empty bins."""
    probability_col = col(probability)
    binned_df = df.select(
        probability_bin(probability, bins).alias("bin"), probability, actual
    )
    all_bins_df = df.sparkSession.range(bins, numPartitions=1).toDF("bin")
    return (
        union_all([binned_df.filter(isnotnull("bin") & is_binary(actual)), all_bins_df])
        .groupBy("bin")
        .agg(
            count(probability).alias("n"),
            avg(probability).alias("mean_probability"),
            avg(actual).alias("observed_rate"),
            avg((probability_col - col(actual)) ** 2).alias("brier_score"),
        )
    )


def error_rates_by_segment(
    df: DataFrame, actual: str, predicted: str, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute error rates per segment of each dimension. `miss_ratio` > 1 means a higher miss rate than overall."""
    segments_df = df.select(explode_segments(dimensions), actual, predicted)
    counts_df = confusion_counts(
        segments_df, actual, predicted, ["dimension", "segment"]
    )
    positives = col("tp") + col("fn")
    return with_totals(
        counts_df, ["dimension"], {"_all_misses": "fn", "_all_positives": positives}
    ).select(
        "dimension",
        "segment",
        "n",
        positives.alias("positives"),
        ratio(col("tp") + col("tn"), "n").alias("accuracy"),
        ratio(col("tp") + col("fp"), "n").alias("flagged_share"),
        ratio("fn", positives).alias("miss_rate"),
        ratio("fp", col("fp") + col("tn")).alias("false_alarm_rate"),
        ratio(ratio("fn", positives), ratio("_all_misses", "_all_positives")).alias(
            "miss_ratio"
        ),
    )


def _confusion_cell(y_true: int, y_pred: int) -> Column:
    return col(_CONFUSION_CELLS[y_true, y_pred])


def _class_scores(label: int) -> dict[str, Column]:
    tp = _confusion_cell(label, label)
    fn = _confusion_cell(label, 1 - label)
    fp = _confusion_cell(1 - label, label)
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fn + fp),
    }


def _counts_per_score(
    df: DataFrame, actual: str, score: str, group_by: Sequence[str]
) -> DataFrame:
    return (
        df.filter(is_binary(actual) & is_finite(score))
        .groupBy(*group_by, score)
        .agg(
            count_if(col(actual) == 1).alias("positives"),
            count_if(col(actual) == 0).alias("negatives"),
        )
    )
