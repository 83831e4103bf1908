"""Exact medians for groups of any size.

Spark's `median` holds all of a group's distinct values in a single task's memory. This module computes value
frequencies first and locates the median from their cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stormledger.operators.ordering import with_running_totals


def group_medians(df: DataFrame, group_by: Sequence[str], value: str) -> DataFrame:
    """Return the count `n` and the `median` of the non-null values in each group."""
    counts_df = (
        df.filter(col(value).isNotNull())
        .groupBy(*group_by, value)
        .agg(count("*").alias("n"))
    )
    return medians_from_counts(counts_df, group_by, value)


def medians_from_counts(
    counts_df: DataFrame, group_by: Sequence[str], value: str
) -> DataFrame:
    """Like `group_medians`, for a frequency table in which `n` is the count of each value per group."""
    cumulative_df = with_running_totals(
        counts_df.select(*group_by, value, "n"),
        group_by,
        [value],
        running={"_up_to": "n"},
        totals={"_all": "n"},
    )
    preceding_count = col("_up_to") - col("n")
    middle_df = cumulative_df.filter(
        (2 * preceding_count <= col("_all")) & (col("_all") <= 2 * col("_up_to"))
    )
    return middle_df.groupBy(*group_by).agg(
        F.max("_all").alias("n"),
        (F.min(value) / 2.0 + F.max(value) / 2.0).alias("median"),
    )
