"""Check probability calibration and bootstrap intervals against reference implementations on synthetic data."""

import math

import numpy as np
import pytest

from stormledger.plans.training.evaluation import (
    metric_confidence_intervals,
    recalibrate_repair_scores,
)
from tests.compare import assert_rows, to_sorted_rows


def cases(count):
    rng = np.random.default_rng(count)
    scores = rng.integers(5, 35, count) / 40
    losses = rng.lognormal(7, 1.2, count)
    return [
        {
            "case_id": i,
            "repair_probability": scores[i],
            "predicted_repairs": int(scores[i] > 0.5),
            "actual_repairs": int(rng.random() < scores[i] ** 2),
            "actual_loss": losses[i],
            "predicted_loss_log": math.log1p(losses[i]) + rng.normal(0, 0.6),
        }
        for i in range(count)
    ]


def reference_metrics(actual, predicted, loss, predicted_log):
    return {
        "accuracy": np.mean(actual == predicted),
        "f1": 2 * (actual * predicted).sum() / (actual + predicted).sum(),
        "r2_log": 1
        - np.mean((np.log1p(loss) - predicted_log) ** 2) / np.log1p(loss).var(),
        "rmse_usd": np.sqrt(np.mean((loss - np.expm1(predicted_log)) ** 2)),
    }


def test_calibration_matches_isotonic_max_min_formula(spark, folder_of, any_size):
    labeled_cases = cases(600)
    scores = sorted({case["repair_probability"] for case in labeled_cases})

    def compute_repair_rate(low, high):
        return np.mean(
            [
                case["actual_repairs"]
                for case in labeled_cases
                if low <= case["repair_probability"] <= high
            ]
        )

    rates = {
        (low, high): compute_repair_rate(low, high)
        for i, low in enumerate(scores)
        for high in scores[i:]
    }
    indices = range(len(scores))
    fitted = [
        max(min(rates[low, high] for high in scores[i:]) for low in scores[: i + 1])
        for i in indices
    ]
    unlabeled_scores = [0.0, 0.512, 1.0, None, math.nan, 1.5]
    rows = labeled_cases + [
        {"case_id": -i, "repair_probability": score}
        for i, score in enumerate(unlabeled_scores, 1)
    ]
    result_df = recalibrate_repair_scores(spark, folder_of(scored_cases=rows)).drop(
        "repair_probability"
    )
    calibrated = [
        float(np.interp(row["repair_probability"], scores, fitted)) for row in rows[:-3]
    ] + [None] * 3
    assert_rows(
        result_df,
        [
            (row["case_id"], row["case_id"] >= 0, value)
            for row, value in zip(rows, calibrated)
        ],
    )


def test_calibration_returns_null_without_labeled_cases(spark, folder_of):
    folder = folder_of(scored_cases=[{"case_id": 1, "repair_probability": 0.5}])
    assert_rows(recalibrate_repair_scores(spark, folder), [(1, 0.5, False, None)])


@pytest.mark.parametrize("count", [40, 12_000])
def test_intervals_match_row_level_bootstrap(spark, folder_of, count):
    rows, rng = cases(count), np.random.default_rng(1)
    column_names = (
        "actual_repairs",
        "predicted_repairs",
        "actual_loss",
        "predicted_loss_log",
    )
    columns = np.array([[row[name] for row in rows] for name in column_names])
    replicates = [
        reference_metrics(*columns[:, rng.integers(0, count, count)])
        for _ in range(2000)
    ]
    result_df = metric_confidence_intervals(spark, folder_of(scored_cases=rows))
    for metric, n, estimate, lower, upper in result_df.collect():
        bootstrap_values = np.array([replicate[metric] for replicate in replicates])
        assert (n, estimate) == (
            count,
            pytest.approx(reference_metrics(*columns)[metric]),
        )
        assert (
            np.quantile(bootstrap_values, 0.005)
            <= lower
            <= np.quantile(bootstrap_values, 0.06)
        )
        assert (
            np.quantile(bootstrap_values, 0.94)
            <= upper
            <= np.quantile(bootstrap_values, 0.995)
        )
    assert_rows(
        metric_confidence_intervals(spark, folder_of(scored_cases=rows[::-1])),
        to_sorted_rows(result_df),
    )


def test_small_samples_have_null_bounds_and_undefined_metrics_are_null(
    spark, folder_of
):
    folder = folder_of(
        scored_cases=[{"case_id": 1, "actual_repairs": 0, "predicted_repairs": 0}]
    )
    estimates = [
        ("accuracy", 1, 1.0),
        ("f1", 1, None),
        ("r2_log", 0, None),
        ("rmse_usd", 0, None),
    ]
    assert_rows(
        metric_confidence_intervals(spark, folder),
        [(*estimate, None, None) for estimate in estimates],
    )
