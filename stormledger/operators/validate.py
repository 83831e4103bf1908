"""Data-quality checks. Results are returned as rows, and a failed check never fails the job."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from stormledger.functions.numeric import is_binary, is_positive
from stormledger.operators.joins import join_lookup
from stormledger.operators.reshape import explode_records, union_all


@dataclass(frozen=True)
class ValidationRule:
    """A data dictionary constraint on a set of columns. `is_valid` applies only to non-null values."""

    name: str
    columns: Sequence[str]
    is_valid: Callable[[Column], Column]


def check_tables(
    tables: Mapping[str, DataFrame], key: str, required: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Run three kinds of check in one scan per table, returning each `observed` value and whether it `passed`.

    `row_count` passes if all tables have the same row count. `unique_key` counts duplicated key values, treating null
    as a single value. `not_null` counts the nulls in each `required` (table, column) pair.
    """
    null_cols = [f"_nulls_{index}" for index in range(len(required))]

    def select_key_and_null_flags(index: int, name: str) -> DataFrame:
        null_flags = [
            isnull(column) if table == name else lit(False)
            for table, column in required
        ]
        return (
            tables[name]
            .select(lit(index), key, *null_flags)
            .toDF("_table", "_key", *null_cols)
        )

    key_counts = (
        union_all(
            select_key_and_null_flags(index, name) for index, name in enumerate(tables)
        )
        .groupBy("_table", "_key")
        .agg(
            F.count("*").alias("_rows"),
            *(count_if(column).alias(column) for column in null_cols),
        )
    )
    table_filters = {name: col("_table") == index for index, name in enumerate(tables)}
    row_counts = {
        name: _sum_or_zero(when(in_table, col("_rows")))
        for name, in_table in table_filters.items()
    }
    duplicate_counts = {
        name: count_if(in_table & (col("_rows") > 1))
        for name, in_table in table_filters.items()
    }
    row_counts_match = size(array_distinct(array(*row_counts.values()))) == 1
    results = [
        *(
            ("row_count", name, None, count, row_counts_match)
            for name, count in row_counts.items()
        ),
        *(
            ("unique_key", name, key, count, count == 0)
            for name, count in duplicate_counts.items()
        ),
        *(
            ("not_null", *pair, _sum_or_zero(column), _sum_or_zero(column) == 0)
            for pair, column in zip(required, null_cols)
        ),
    ]
    fields = ("check_name", "table_name", "column_name", "observed", "passed")
    return key_counts.agg(
        explode_records(dict(zip(fields, result)) for result in results)
    )


def find_key_mismatches(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return the keys that don't have exactly one row in every table, with a row count column named after each table."""
    tagged_keys = union_all(
        df.select(key, lit(index).alias("_table"))
        for index, df in enumerate(tables.values())
    )
    counts = (
        tagged_keys.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            *(
                count_if(col("_table") == index).alias(name)
                for index, name in enumerate(tables)
            )
        )
    )
    return counts.withColumns(
        {
            "is_missing": array_min(array(*tables)) == 0,
            "is_repeated": array_max(array(*tables)) > 1,
        }
    ).filter(col("is_missing") | col("is_repeated"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the row count, distinct row count and conflicting columns for each duplicate key.

    Duplicates are detected from the key column alone, so only their rows are compared across all columns.
    """
    keyed = df.filter(isnotnull(key))
    duplicate_keys = keyed.groupBy(key).count().filter(col("count") > 1).select(key)
    versions = (
        join_lookup(keyed, duplicate_keys, [key], "left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_n"))
    )

    def name_if_conflicting(column: str) -> Column:
        partly_null = F.count(column).between(1, F.count("*") - 1)
        return when(partly_null | (F.min(column) != F.max(column)), column)

    return versions.groupBy(key).agg(
        F.sum("_n").alias("row_count"),
        F.count("*").alias("version_count"),
        concat_ws(
            ",", *map(name_if_conflicting, sorted(set(df.columns) - {key}))
        ).alias("differing_columns"),
    )


def count_rule_violations(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Count the non-null values checked and the violations for each rule and column."""
    metrics = [
        {
            "column_name": column,
            "rule_name": rule.name,
            "checked_rows": F.count(column),
            "violations": count_if(isnotnull(column) & ~rule.is_valid(col(column))),
        }
        for rule in rules
        for column in rule.columns
    ]
    return df.agg(explode_records(metrics)).withColumn("passed", col("violations") == 0)


def audit_missing_amounts(
    df: DataFrame, flag_by_amount: Mapping[str, str]
) -> DataFrame:
    """Check whether null amounts represent zero by comparing each amount column with its flag column."""

    def build_metrics(amount: str, flag: str) -> dict[str, object]:
        is_missing = isnull(amount)
        flag_value = col(flag)
        return {
            "flag_column": flag,
            "amount_column": amount,
            "null_amounts": count_if(is_missing),
            "structural_nulls": count_if(is_missing & (flag_value == 0)),
            "suspect_nulls": count_if(is_missing & (flag_value == 1)),
            "undecided_nulls": count_if(
                is_missing & (flag_value.isNull() | ~is_binary(flag_value))
            ),
            "unflagged_amounts": count_if((flag_value == 0) & is_positive(amount)),
        }

    return df.agg(
        explode_records(
            build_metrics(amount, flag) for amount, flag in flag_by_amount.items()
        )
    )


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))
