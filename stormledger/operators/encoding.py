"""Categorical encoding, class weights and target transforms."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    log1p,
    row_number,
    when,
)

from stormledger.functions.numeric import flag, is_positive, percent, ratio
from stormledger.operators.joins import join_lookup
from stormledger.operators.ordering import with_row_number
from stormledger.operators.sizing import SizedTable, measure


def encode_binary(column: str, positive_value: str, negative_value: str) -> Column:
    """Encode `positive_value` as 1, `negative_value` as 0 and any other value as null."""
    return (
        when(col(column) == positive_value, 1)
        .when(col(column) == negative_value, 0)
        .cast("long")
    )


def encode_one_hot(column: str, levels: Mapping[str, str]) -> dict[str, Column]:
    """Return a named 0/1 indicator column per level. Any other value, including null, encodes as all zeros."""
    return {name: flag(col(column) == level) for name, level in levels.items()}


def map_to_literals(column: Column, mapping: Mapping[Hashable, object]) -> Column:
    """Map column values to the literals in `mapping` using null-safe equality. Unmapped values become null."""
    cases = [
        when(column.eqNullSafe(lit(value)), lit(literal))
        for value, literal in mapping.items()
    ]
    return coalesce(*cases, lit(None))


def fit_label_encoding(df: DataFrame, column: str) -> SizedTable:
    """Assign each distinct non-null value a `code`: its zero-based index in code-point order."""
    numbered_df = with_row_number(
        df.select(column).dropna().distinct(), [], [column], "code"
    )
    return measure(numbered_df.withColumn("code", col("code") - 1))


def apply_label_encoding(
    df: DataFrame, column: str, codes: SizedTable, output_col: str
) -> DataFrame:
    """Add the fitted code as `output_col`. Null and unseen values share the code after the last fitted one."""
    encoded_df = join_lookup(df, codes, [column])
    return encoded_df.withColumn(output_col, coalesce("code", lit(codes.rows))).drop(
        "code"
    )


def assemble_features(input_cols: Sequence[str]) -> Column:
    """Combine the input columns into an array of doubles, in the given order."""
    return array(*input_cols).cast("array<double>")


def with_log_target(df: DataFrame, target: str) -> DataFrame:
    """Keep rows with a positive target and add its log1p as `<target>_log` to reduce right skew."""
    return df.filter(is_positive(target)).withColumn(f"{target}_log", log1p(target))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return each class's count, percentage and balanced weight, plus the majority-class baseline accuracy."""
    counts_df = df.filter(isnotnull(label)).groupBy(label).agg(count("*").alias("n"))
    rank_window = Window.orderBy(desc("n"), label)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_rows = F.sum("n").over(full_window)
    return counts_df.select(
        label,
        "n",
        percent("n", total_rows).alias("pct"),
        ratio(total_rows, count("*").over(full_window) * col("n")).alias(
            "balanced_weight"
        ),
        (row_number().over(rank_window) == 1).alias("is_majority"),
        ratio(F.max("n").over(full_window), total_rows).alias("majority_accuracy"),
    ).orderBy(label)


def with_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add a `weight` column such that every class has the same total weight and the mean weight is 1."""
    weights_df = class_balance(df, label).select(
        label, col("balanced_weight").alias("weight")
    )
    return join_lookup(df, weights_df, [label])
