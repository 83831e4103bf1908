"""Approximate aggregations with a known error, from one scan that shuffles fixed-size sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from stormledger.operators.rates import with_subtotals
from stormledger.operators.reshape import explode_segments, alias_columns

# Sketches are pre-merged into this many buckets, so that no single task reads one from every partition.
_MERGE_BUCKETS = 64

# Retaining 2^13 hashes gives exact counts up to 8,192 distinct values, and a standard error of 1.1% beyond that.
_DISTINCT_LOG_SIZE = 13


def approx_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return, per group and `probability`, the exact count `n` and an `estimate` within `rank_error` * n ranks."""
    estimates = percentile_approx(
        col(value_col).cast("double"), list(probabilities), math.ceil(4 / rank_error)
    )
    quantiles_df = df.groupBy(*group_by).agg(
        count(value_col).alias("n"), estimates.alias("estimate")
    )
    quantile_pairs = arrays_zip(
        lit(list(probabilities)).alias("probability"), "estimate"
    )
    return quantiles_df.select(*group_by, "n", inline(quantile_pairs))


def approx_distinct_rollup(
    df: DataFrame, levels: Mapping[str, str], distinct: Mapping[str, str]
) -> DataFrame:
    """Roll up exact row counts and approximate distinct counts over `levels`, as in `with_subtotals`.

    Sketches are built once at the finest level and unioned for coarser levels. A theta sketch keeps
    the lowest hashes, so neither row order nor duplicate rows can change an estimate.
    """
    sketches = {
        name: theta_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _DISTINCT_LOG_SIZE
        )
        for name, column in distinct.items()
    }
    partial_sketches_df = (
        _with_merge_bucket(df)
        .groupBy("_lane", *levels.values())
        .agg(count("*").alias("n"), *alias_columns(sketches))
    )
    estimates = {
        name: theta_sketch_estimate(theta_union_agg(name, _DISTINCT_LOG_SIZE))
        for name in distinct
    }
    return with_subtotals(
        partial_sketches_df,
        levels,
        [F.sum("n").alias("row_count"), *alias_columns(estimates)],
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Return the values that make up at least `share` of each column's non-null rows, with approximate counts.

    Counts are accurate to within `error` times the non-null row count, and no value with a frequency below
    `share` - `error` is reported. A frequent-items sketch with m counters has an error of at most 3.5 / m,
    which is kept under half of `error`.
    """
    num_counters = lit(math.ceil(7 / error))
    unpivoted_df = df.select(
        explode_segments(
            {column: col(column) for column in columns}, "column_name", "value_text"
        )
    )
    partial_sketches_df = (
        _with_merge_bucket(unpivoted_df.filter(isnotnull("value_text")))
        .groupBy("_lane", "column_name")
        .agg(
            count("*").alias("n"),
            _call_approx_top_k("accumulate", col("value_text"), num_counters).alias(
                "sketch"
            ),
        )
    )
    merged_sketch = _call_approx_top_k("combine", col("sketch"), num_counters)
    frequent_items = _call_approx_top_k(
        "estimate", merged_sketch, lit(math.ceil(1 / (share - error)))
    )
    return (
        partial_sketches_df.groupBy("column_name")
        .agg(
            F.sum("n").alias("non_null_rows"),
            inline(frequent_items).alias("value_text", "approx_count"),
        )
        .filter(col("approx_count") >= col("non_null_rows") * (share - error / 2))
        .select("column_name", "value_text", "non_null_rows", "approx_count")
    )


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS)


def _call_approx_top_k(operation: str, *args: Column) -> Column:
    return call_function(f"approx_top_k_{operation}", *args)
