"""Bootstrap confidence intervals for model metrics, computed in a single pass over the data.

Every metric here is a function of sums, so rows need not be resampled individually. For classification, multinomial
sampling of the four confusion matrix cells is equivalent to a row-level bootstrap. For regression, rows are hashed into
many small buckets that are resampled whole; bucket assignment is random, so the sampling variance is preserved.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log1p, pmod, var_pop, xxhash64

from stormledger.operators.classification import confusion_counts
from stormledger.operators.regression import with_prediction
from stormledger.operators.reshape import create_literal_df

MIN_SAMPLE_SIZE = 30

_NUM_RESAMPLES = 2000
_NUM_BUCKETS = 8192
_INTERVAL_SCHEMA = (
    "metric string, n bigint, estimate double, lower_bound double, upper_bound double"
)


def classification_metric_intervals(
    df: DataFrame, actual: str, predicted: str, level: float = 0.95, seed: int = 42
) -> DataFrame:
    """Return `accuracy` and positive-class `f1`, each with sample size `n`, exact `estimate` and percentile bounds.

    An undefined metric has a null estimate and bounds. All bounds are null with fewer than `MIN_SAMPLE_SIZE` rows.
    """
    cell_counts = np.array(
        confusion_counts(df, actual, predicted).select("tn", "fp", "fn", "tp").first()
    )
    n = int(cell_counts.sum())

    def compute_metrics(counts: np.ndarray) -> dict[str, float]:
        tn, fp, fn, tp = counts
        return {"accuracy": (tn + tp) / counts.sum(), "f1": 2 * tp / (2 * tp + fp + fn)}

    return _bootstrap_intervals(
        df,
        n,
        compute_metrics,
        cell_counts,
        lambda rng: rng.multinomial(n, cell_counts / n),
        level,
        seed,
    )


def regression_metric_intervals(
    df: DataFrame,
    key: str,
    actual: str,
    predicted_log: str,
    level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Like `classification_metric_intervals`, for log-scale `r2_log` and original-scale `rmse`. `key` must be unique."""
    actual_log = log1p(actual)
    bucket_stats = (
        with_prediction(df, actual, predicted_log, "_predicted")
        .groupBy(pmod(xxhash64(lit(seed), key), lit(_NUM_BUCKETS)).alias("bundle"))
        .agg(
            count("*"),
            avg(actual_log),
            var_pop(actual_log),
            F.min(actual_log),
            F.max(actual_log),
            F.sum((actual_log - col(predicted_log)) ** 2),
            F.sum((col(actual) - col("_predicted")) ** 2),
        )
        .toArrow()
        .sort_by("bundle")
    )
    _, counts, mean, variance, minimum, maximum, log_sse, sse = (
        column.to_numpy() for column in bucket_stats.columns
    )

    def compute_metrics(indices: np.ndarray) -> dict[str, float]:
        sizes, means = counts[indices], mean[indices]
        total_sum_squares = (
            sizes
            * (variance[indices] + (means - (sizes * means).sum() / sizes.sum()) ** 2)
        ).sum()
        has_variance = minimum[indices].min(initial=np.inf) < maximum[indices].max(
            initial=-np.inf
        )
        return {
            "r2_log": (
                1 - log_sse[indices].sum() / total_sum_squares
                if has_variance
                else np.nan
            ),
            "rmse": np.sqrt(sse[indices].sum() / sizes.sum()),
        }

    bucket_indices = np.arange(len(counts))
    return _bootstrap_intervals(
        df,
        int(counts.sum()),
        compute_metrics,
        bucket_indices,
        lambda rng: rng.choice(bucket_indices, len(counts)),
        level,
        seed,
    )


def _bootstrap_intervals(
    df: DataFrame,
    n: int,
    compute_metrics: Callable[[np.ndarray], dict[str, float]],
    observed: np.ndarray,
    resample: Callable[[np.random.Generator], np.ndarray],
    level: float,
    seed: int,
) -> DataFrame:
    rng = np.random.default_rng(seed)
    with np.errstate(all="ignore"):
        estimates = compute_metrics(observed)
        replicates = [
            compute_metrics(resample(rng))
            for _ in range(_NUM_RESAMPLES if n >= MIN_SAMPLE_SIZE else 0)
        ]

    def build_interval_row(metric: str, estimate: float) -> tuple:
        if np.isnan(estimate):
            return metric, n, None, None, None
        quantiles = [(1 - level) / 2, (1 + level) / 2]
        bounds = (
            np.nanquantile(
                [replicate[metric] for replicate in replicates],
                quantiles,
                method="nearest",
            )
            if replicates
            else (None, None)
        )
        return metric, n, float(estimate), *bounds

    return create_literal_df(
        df.sparkSession,
        [build_interval_row(*item) for item in estimates.items()],
        _INTERVAL_SCHEMA,
    )
