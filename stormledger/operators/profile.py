"""Table profiling: shape, types, null counts and most frequent values. Each report takes one scan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)
from pyspark.sql.types import NumericType

from stormledger.functions.numeric import is_finite, percent, ratio
from stormledger.operators.ordering import SortKeys, sort_report, top_k, with_totals
from stormledger.operators.reshape import create_literal_df, segment_counts, union_all


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the table's `row_count` and `column_count`."""
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).cast("long").alias("column_count"),
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, 1-based ordinal and data type."""
    columns = [
        (field.name, ordinal, field.dataType.simpleString())
        for ordinal, field in enumerate(df.schema, 1)
    ]
    return create_literal_df(
        df.sparkSession,
        columns,
        "column_name string, ordinal bigint, column_type string",
    )


def column_summary(df: DataFrame) -> DataFrame:
    """Return `row_count` and `null_count` for each column, plus `mean_value` for numeric columns."""
    numeric_columns = _numeric_columns(df)
    means = [
        avg(column) if column in numeric_columns else lit(None) for column in df.columns
    ]
    stats_df = df.agg(
        *_non_null_count_exprs(df), array(*means).cast("array<double>").alias("means")
    )
    return _unpivot_column_stats(stats_df, df.columns).select(
        "column_name",
        "row_count",
        "null_count",
        get("means", "position").alias("mean_value"),
    )


def null_audit(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that has nulls, highest count first."""
    counts_df = _unpivot_column_stats(
        df.agg(*_non_null_count_exprs(df)), df.columns
    ).filter(col("null_count") > 0)
    pct_null = percent("null_count", "row_count", ties_to_even=True)
    return sort_report(
        counts_df.select("column_name", "null_count", pct_null.alias("pct_null")),
        [desc("null_count"), "column_name"],
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's type and exact null and distinct counts, plus zero count, range and mean if numeric.

    Value counts take one shuffle per data type, and every statistic is derived from those counts.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    stats_df = union_all(
        _compute_value_stats(df.select(*columns))
        for columns in columns_by_type.values()
    )
    is_numeric = col("column_name").isin(_numeric_columns(df))
    return (
        describe_schema(df)
        .join(stats_df, "column_name", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "zero_count"])
        .select(
            "column_name",
            "ordinal",
            "column_type",
            "row_count",
            lit(len(df.columns)).cast("long").alias("column_count"),
            "null_count",
            "distinct_count",
            when(is_numeric, col("zero_count")).alias("zero_count"),
            "min_value",
            "max_value",
            "mean_value",
        )
    )


def preview_rows(
    df: DataFrame, num_rows: int = 3, order_by: SortKeys = ()
) -> DataFrame:
    """Transpose the first `num_rows` rows into one row per column, with string values in `row_1`, `row_2`, etc.

    Without `order_by`, the rows are arbitrary and only a small part of the table is scanned.
    """
    head_df = (df.orderBy(*order_by) if order_by else df).limit(num_rows)
    unpivoted_df = sort_report(
        head_df, order_by or [monotonically_increasing_id()], "_row"
    ).select(
        "_row",
        posexplode(array(*(col(column).cast("string") for column in df.columns))),
    )
    pivot_exprs = [
        F.max(when(col("_row") == row, col("col"))).alias(f"row_{row}")
        for row in range(1, num_rows + 1)
    ]
    return unpivoted_df.groupBy(
        get(lit(df.columns), "pos").alias("column_name"),
        (col("pos") + 1).cast("long").alias("ordinal"),
    ).agg(*pivot_exprs)


def value_distribution(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return each column's `k` most frequent values as strings. `pct` is relative to all its non-null rows."""
    counts_df = with_totals(
        value_counts(df, columns), ["column_name"], {"_filled": "n"}
    )
    top_values_df = top_k(
        counts_df, ["column_name"], [desc("n"), "value_text"], k, "sort_order"
    )
    return top_values_df.select(
        "column_name",
        "value_text",
        "n",
        percent("n", "_filled").alias("pct"),
        "sort_order",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count `n` per `column_name` and non-null `value_text`."""
    counts_df = segment_counts(
        df, {column: col(column) for column in columns}, {"n": lit(True)}
    )
    return counts_df.toDF("column_name", "value_text", "n").filter(
        isnotnull("value_text")
    )


def _numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _non_null_count_exprs(df: DataFrame) -> list[Column]:
    return [
        count("*").alias("row_count"),
        array(*map(count, df.columns)).alias("filled"),
    ]


def _unpivot_column_stats(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = stats_df.select(
        "*", posexplode(lit(list(columns))).alias("position", "column_name")
    )
    return unpivoted_df.withColumn(
        "null_count", col("row_count") - get("filled", "position")
    )


def _compute_value_stats(df: DataFrame) -> DataFrame:
    """Compute the `column_profile` statistics for a DataFrame whose columns all have the same type."""
    unpivoted_df = df.select(posexplode(array(*df.columns)).alias("position", "value"))
    numeric_value = (
        col("value").cast("double")
        if _numeric_columns(df)
        else lit(None).cast("double")
    )
    n = col("count")
    finite_value = when(is_finite(numeric_value), numeric_value)
    return (
        unpivoted_df.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            get(lit(df.columns), "position").alias("column_name"),
            F.sum(n).alias("row_count"),
            F.sum(when(isnull("value"), n)).alias("null_count"),
            count("value").alias("distinct_count"),
            F.sum(when(numeric_value == 0, n)).alias("zero_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            ratio(
                F.sum(finite_value * n), F.sum(when(is_finite(numeric_value), n))
            ).alias("mean_value"),
        )
    )
