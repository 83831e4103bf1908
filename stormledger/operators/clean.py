"""Row filtering and missing-value imputation."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType

from stormledger.functions.numeric import flag, ratio
from stormledger.operators.joins import join_lookup
from stormledger.operators.sizing import SizedTable

# Predicates that a row must satisfy, keyed by rejection reason.
Requirements = Mapping[str, Column]


def filter_eligible(df: DataFrame, requirements: Requirements) -> DataFrame:
    """Return the rows that meet every requirement."""
    return df.filter(reduce(operator.and_, requirements.values()))


def first_failed_requirement(requirements: Requirements) -> Column:
    """Return the name of the first requirement that a row fails, or null if it meets them all."""
    return coalesce(
        *(
            when(flag(predicate) == 0, reason)
            for reason, predicate in requirements.items()
        )
    )


def eligibility_funnel(
    df: DataFrame, group: str, requirements: Requirements
) -> DataFrame:
    """Return each group's row count `n` and `share` by `outcome`: the first failed requirement, or 'kept'."""
    outcome = coalesce(first_failed_requirement(requirements), lit("kept")).alias(
        "outcome"
    )
    counts_df = df.groupBy(group, outcome).agg(count("*").alias("n"))
    return counts_df.withColumn(
        "share", ratio("n", F.sum("n").over(Window.partitionBy(group)))
    )


def fill_nulls_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null with 0 in columns where it means "none". Data types and NaN values are preserved."""
    return df.withColumns(
        {
            name: coalesce(name, lit(0).cast(df.schema[name].dataType))
            for name in columns
        }
    )


def impute_by_group(
    df: DataFrame,
    column: str,
    group: str,
    fill_values: DataFrame | SizedTable,
    fill_column: str,
) -> DataFrame:
    """Impute nulls in `column` with the group's fill value, defaulting to 0, and flag them in `<column>_imputed`.

    `fill_values` has the columns `group` and `fill_column`. The imputed column is cast to double. A null group
    never matches a fill value.
    """
    imputed = coalesce(col(column).cast("double"), fill_column, lit(0.0))
    return (
        join_lookup(df, fill_values, [group])
        .withColumns({column: imputed, f"{column}_imputed": flag(isnull(column))})
        .drop(fill_column)
    )


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true for rows of `df` with no null or NaN in any numeric column."""
    numeric_fields = [
        field for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    predicates = [isnotnull(field.name) for field in numeric_fields]
    predicates += [
        ~isnan(field.name)
        for field in numeric_fields
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    return reduce(operator.and_, predicates, lit(True))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any numeric column."""
    return df.dropna(
        subset=[
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    )


def split_columns(
    df: DataFrame, key: str, column_groups: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Split a wide table into one table per column group, each including the key. Rows are not deduplicated."""
    return {name: df.select(key, *columns) for name, columns in column_groups.items()}
