"""Helpers for unpivoting columns into rows and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator column for `select` that yields one row per record. Non-Column values become literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def explode_segments(
    dimensions: Mapping[str, Column],
    name_col: str = "dimension",
    value_col: str = "segment",
) -> Column:
    """Build a generator column of each dimension's name and string value, so one scan can group by them all."""
    return explode_records(
        {name_col: dimension, value_col: column.cast("string")}
        for dimension, column in dimensions.items()
    )


def segment_counts(
    df: DataFrame, dimensions: Mapping[str, Column], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows that match each of `conditions`, per `dimension` and `segment`.

    Rows are pre-aggregated by all dimensions together, so only the aggregated counts are exploded into segments.
    """
    group_keys = {
        f"_dimension_{position}": column
        for position, column in enumerate(dimensions.values())
    }
    aggregated_df = df.groupBy(*alias_columns(group_keys)).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return (
        aggregated_df.select(
            explode_segments(dict(zip(dimensions, map(col, group_keys)))), *conditions
        )
        .groupBy("dimension", "segment")
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(summaries: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    unioned_df = union_all(summaries)
    return unioned_df.agg(
        *(F.max(column).alias(column) for column in unioned_df.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small list of rows. Using Arrow avoids starting Python workers on the executors."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
