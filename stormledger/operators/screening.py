"""Feature screening: correlation with the targets, and drift between two populations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    get,
    isnotnull,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from stormledger.functions.numeric import ratio
from stormledger.operators.ordering import with_totals
from stormledger.operators.reshape import (
    create_literal_df,
    alias_columns,
    segment_counts,
    union_all,
)


def feature_target_stats(
    df: DataFrame,
    features: Sequence[str],
    means: Mapping[str, Column],
    targets: Mapping[str, Column],
) -> DataFrame:
    """Return each feature's mean under each condition in `means`, and its correlation with each target.

    Each Pearson correlation uses the rows with a non-null target, and is null if either variable is constant.
    """
    value = col("_value")

    def compute_correlation(target: str) -> Column:
        paired_value = when(isnotnull(target), value)
        both_vary = (F.min(paired_value) < F.max(paired_value)) & (
            F.min(target) < F.max(target)
        )
        return when(
            both_vary,
            ratio(
                covar_pop(paired_value, target),
                stddev_pop(paired_value) * stddev_pop(target),
            ),
        )

    feature_values = array(*(col(feature).cast("double") for feature in features))
    unpivoted_df = df.select(
        posexplode(feature_values).alias("_position", "_value"),
        *alias_columns({**means, **targets}),
    )
    all_features_df = df.sparkSession.range(len(features), numPartitions=1).toDF(
        "_position"
    )
    return (
        union_all([unpivoted_df, all_features_df])
        .groupBy("_position")
        .agg(
            get(lit(list(features)), col("_position").cast("int")).alias("feature"),
            *(avg(when(col(name), value)).alias(name) for name in means),
            *(compute_correlation(name).alias(name) for name in targets),
        )
        .drop("_position")
    )


def distribution_drift(
    reference_df: DataFrame, current_df: DataFrame, buckets: Mapping[str, Column]
) -> DataFrame:
    """Return each feature's total variation distance (0 to 1) between the two DataFrames' bucket distributions.

    Null is its own bucket. `unseen_rows` counts the rows of `current_df` in buckets absent from `reference_df`.
    """
    dataset_counts = [
        segment_counts(df, buckets, {name: lit(True)})
        for name, df in (("known", reference_df), ("new", current_df))
    ]
    counts_df = (
        union_all(dataset_counts)
        .fillna(0)
        .groupBy(col("dimension").alias("feature"), "segment")
        .agg(F.sum("known").alias("known"), F.sum("new").alias("new"))
    )
    with_totals_df = with_totals(
        counts_df, ["feature"], {"all_known": "known", "all_new": "new"}
    )
    all_features_df = create_literal_df(
        reference_df.sparkSession, zip(buckets), "feature string"
    )
    return (
        union_all([with_totals_df, all_features_df])
        .groupBy("feature")
        .agg(
            count("known").alias("bucket_count"),
            (
                F.sum(F.abs(ratio("known", "all_known") - ratio("new", "all_new"))) / 2
            ).alias("distance"),
            F.sum(when(col("known") == 0, col("new")).otherwise(0)).alias(
                "unseen_rows"
            ),
        )
    )
