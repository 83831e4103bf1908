"""Skew-resistant equi-joins for keys that dominate the input or fan out to dominate the output.

Hot keys are detected first and stored in a table, so their number is unbounded. Each is salted in proportion to its
output size: its rows are distributed across salts in the table that has most of them, and replicated in the others.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)

from stormledger.operators.reshape import alias_columns, union_all
from stormledger.operators.sizing import SizedTable, measure, repartition_evenly
from stormledger.session import hot_key_rows, shuffle_partitions

_SALT = "_salt"
_HASH = "_key_hash"
_LEADER = "_leader"
_PIECES = "_pieces"

# When checking a single table, the sampling fraction is chosen to yield about this many rows of a hot key.
_HOT_KEY_SAMPLE_COUNT = 100
# Splits are hash-partitioned across tasks, so this many per task are needed to balance the load.
_SPLITS_PER_TASK = 16


@dataclass(frozen=True)
class JoinSide:
    """An input to `aggregate_join`: a table, its grouping columns and the expressions to sum."""

    table: DataFrame
    by: Sequence[str] = ()
    sums: Mapping[str, Column] = field(default_factory=dict)


def aggregate_join(
    sides: Sequence[JoinSide], key: str, count_as: str = "n"
) -> DataFrame:
    """Compute counts and sums over the inner join of the tables without fan-out on duplicate keys.

    Every table but the first is pre-aggregated to counts and sums per key, which are then multiplied (Yan and Larson's
    eager aggregation). A key with a million rows in two tables thus produces a million joined rows, not 10^12, and
    those are distributed across all tasks. Pass the table with the grouping columns first.
    """
    count_cols = [f"_rows_{index}" for index in range(len(sides))]
    non_null_dfs = [side.table.filter(isnotnull(key)) for side in sides]
    first_df = non_null_dfs[0].select(
        key,
        *sides[0].by,
        lit(1).cast("long").alias(count_cols[0]),
        *alias_columns(sides[0].sums),
    )
    aggregated_dfs = [
        table.groupBy(key, *side.by).agg(
            F.count("*").alias(count_col),
            *(F.sum(expr).alias(name) for name, expr in side.sums.items()),
        )
        for table, side, count_col in zip(non_null_dfs[1:], sides[1:], count_cols[1:])
    ]
    sum_exprs = [
        F.sum(
            math.prod(
                (col(other) for other in count_cols if other != count_col),
                start=col(name),
            )
        ).alias(name)
        for side, count_col in zip(sides, count_cols)
        for name in side.sums
    ]
    return (
        _join_salted(
            [first_df, *aggregated_dfs], key, _find_hot_keys([first_df], [key])
        )
        .groupBy(*(column for side in sides for column in side.by))
        .agg(F.sum(math.prod(map(col, count_cols))).alias(count_as), *sum_exprs)
    )


def join_on_key(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Inner-join the tables on `key` with one shuffle each. Null keys never match; duplicate keys fan out."""
    non_null_dfs = [table.filter(isnotnull(key)) for table in tables]
    return _join_salted(non_null_dfs, key, _find_hot_keys(non_null_dfs, [key]))


def left_join_to_base(
    base_df: DataFrame, tables: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Left-join tables without hot keys to `base_df`, with one shuffle each, so any of their joins can be derived.

    A column named after each joined table holds its row number within the key, or null if there is no match.
    Filter the result with `in_inner_join` to get the rows of a particular inner join.
    """
    key_window = Window.partitionBy(key).orderBy(key)
    joined_df = base_df.filter(isnotnull(key))
    for name, table in tables.items():
        numbered_df = table.filter(isnotnull(key)).withColumn(
            name, row_number().over(key_window)
        )
        joined_df = joined_df.join(numbered_df.hint("merge"), key, "left")
    return joined_df


def in_inner_join(table_names: Sequence[str], ignoring: Sequence[str] = ()) -> Column:
    """Return whether a `left_join_to_base` row belongs to the inner join of the base with only the named tables."""
    dedup_predicates = [coalesce(name, lit(1)) == 1 for name in ignoring]
    return reduce(operator.and_, [*map(isnotnull, table_names), *dedup_predicates])


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    salted: bool = True,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key. `how` is left, inner, left_semi or left_anti.

    The lookup is measured first and broadcast only if it is small enough. Otherwise both sides are shuffled, with the
    hot keys of `df` salted. Salting scans `df` several times. If it is expensive to compute, pass `salted=False` and
    let adaptive query execution (AQE) split the skewed partitions instead.
    """
    sized_lookup = measure(lookup)
    lookup_df = _broadcast_if_small(sized_lookup)
    if (
        salted
        and not sized_lookup.can_broadcast
        and not df.isStreaming
        and (hot_keys := _find_hot_keys([df], keys)).rows
    ):
        df = _salt(df, keys, hot_keys, 0)
        lookup_df = _salt(lookup_df, keys, hot_keys, 1)
        keys = [*keys, _SALT]
    return _join(df, lookup_df, keys, how, match_nulls).drop(_SALT)


def join_aggregates(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two aggregated tables with few rows per group. The join is null-safe, matching `groupBy` semantics."""
    return _join(left, right, keys, how, match_nulls=True)


def split_hot_keys(tables: Sequence[DataFrame], key: str) -> list[list[DataFrame]]:
    """Return the tables with hot join keys removed, followed by each table's hot-key rows if any keys are hot."""
    hot_keys = _find_hot_keys(
        [table.filter(isnotnull(key)) for table in tables], [key], exact=True
    )
    if not hot_keys.rows:
        return [list(tables)]
    is_hot = _key_hash([key]) == col(_HASH)
    return [
        [table.join(_broadcast_if_small(hot_keys), is_hot, how) for table in tables]
        for how in ("anti", "semi")
    ]


def _broadcast_if_small(sized: SizedTable) -> DataFrame:
    return broadcast(sized.table) if sized.can_broadcast else sized.table


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(col(key), col(alias)) for key, alias in right_aliases.items()]
    conditions = [
        left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key
        for left_key, right_key in key_pairs
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _join_salted(
    tables: Sequence[DataFrame], key: str, hot_keys: SizedTable
) -> DataFrame:
    """Inner-join with hot keys salted. Their output can far exceed the input, so partitioning is not left to Spark."""
    if not hot_keys.rows:
        return reduce(lambda left, right: left.join(right, key), tables)
    salted_dfs = [
        repartition_evenly(_salt(table, [key], hot_keys, index), key, _SALT)
        for index, table in enumerate(tables)
    ]
    return reduce(lambda left, right: left.join(right, [key, _SALT]), salted_dfs).drop(
        _SALT
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join keys as strings, so that equal int and bigint values get the same hash."""
    return xxhash64(*(col(key).cast("string") for key in keys))


def _find_hot_keys(
    tables: Sequence[DataFrame], keys: Sequence[str], exact: bool = False
) -> SizedTable:
    """Return each hot key's hash, the index of the table with most of its rows, and its number of splits.

    A key is hot based on the product of its row counts across the tables. A few dozen rows in each can be enough, which
    sampling would miss, so multiple tables are counted in full. The counts affect only the plan, never the result.
    """
    spark = tables[0].sparkSession
    threshold = hot_key_rows(spark)
    fraction = (
        1.0 if exact or len(tables) > 1 else min(1.0, _HOT_KEY_SAMPLE_COUNT / threshold)
    )
    sampled_keys_df = union_all(
        table.select(*keys)
        .sample(fraction, seed=0)
        .select(_key_hash(keys).alias(_HASH), lit(index).alias("table"))
        for index, table in enumerate(tables)
    )
    row_counts = [
        count_if(col("table") == index) / fraction for index in range(len(tables))
    ]
    max_count = array_max(array(*row_counts))
    load_factor = (
        math.prod(greatest(count, lit(1.0)) for count in row_counts) / threshold
    )
    num_splits = ceil(
        least(load_factor, max_count, lit(_SPLITS_PER_TASK * shuffle_partitions(spark)))
    )
    key_stats_df = sampled_keys_df.groupBy(_HASH).agg(
        (array_position(array(*row_counts), max_count) - 1).alias(_LEADER),
        num_splits.alias(_PIECES),
        load_factor.alias("load"),
    )
    return measure(key_stats_df.filter(col("load") >= 1).drop("load"))


def _salt(
    table: DataFrame, keys: Sequence[str], hot_keys: SizedTable, table_index: int
) -> DataFrame:
    """Assign one salt per row where this table is a hot key's largest side; otherwise replicate the row per salt.

    Salts are assigned round-robin, so even exact duplicates are distributed. Those rows are sorted first to keep the
    assignment deterministic across task retries.
    """
    joined_df = table.join(
        _broadcast_if_small(hot_keys), _key_hash(keys) == col(_HASH), "left"
    )
    is_largest_side = col(_LEADER).eqNullSafe(table_index)
    sort_keys = [
        to_json(name) if "map<" in dtype else col(name) for name, dtype in table.dtypes
    ]
    round_robin_salt = (monotonically_increasing_id() + spark_partition_id()) % col(
        _PIECES
    )
    all_salts = explode(sequence(lit(0), coalesce(_PIECES, lit(1)) - 1))
    salted_df = (
        joined_df.filter(is_largest_side)
        .sortWithinPartitions(*sort_keys)
        .select(*table.columns, round_robin_salt.alias(_SALT))
    )
    return salted_df.unionByName(
        joined_df.filter(~is_largest_side).select(
            *table.columns, all_salts.alias(_SALT)
        )
    )
