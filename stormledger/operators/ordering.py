"""Row numbers, running totals and top-k rows within groups of any size.

A window function processes each group in a single task. To avoid that, large tables are range-partitioned, so
a group may span several partitions. Each partition is computed independently and then offset by the totals of
the preceding ones. Tables measured to be small use a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from stormledger.functions.numeric import Operand, as_column
from stormledger.operators.joins import join_lookup
from stormledger.operators.reshape import alias_columns
from stormledger.operators.sizing import (
    SizedTable,
    materialize,
    measure,
    repartition_evenly,
)

SortKeys = Sequence[Column | str]

_SLICE_COL = "_slice"
_SLICE_OFFSET_COL = "_slice_offset"
_COPIES_PER_RUN = 10_000


def with_row_number(
    df: DataFrame | SizedTable,
    group_by: Sequence[str],
    order_by: SortKeys,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each group by `order_by`. The ordering should have no ties."""
    sized = measure(df)
    if sized.fits_one_task:
        row_number = F.row_number().over(
            Window.partitionBy(*group_by).orderBy(*order_by)
        )
        return sized.table.coalesce(1).withColumn(output_col, row_number.cast("long"))

    sort_keys = [*group_by, *order_by]
    sorted_df = sized.table.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                _SLICE_COL: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = partitioned_df.groupBy(_SLICE_COL, *group_by).agg(
        count("*").alias("_rows"), F.min(output_col).alias("_first")
    )
    offset = _sum_preceding_slices("_rows", group_by) + 1 - col("_first")
    offsets_df = partition_stats_df.select(
        _SLICE_COL, *group_by, offset.alias(_SLICE_OFFSET_COL)
    )
    joined_df = join_lookup(
        partitioned_df, offsets_df, [_SLICE_COL, *group_by], match_nulls=True
    )
    return joined_df.withColumn(
        output_col, col(output_col) + col(_SLICE_OFFSET_COL)
    ).drop(_SLICE_COL, _SLICE_OFFSET_COL)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortKeys,
    running: Mapping[str, Operand],
    totals: Mapping[str, Operand] | None = None,
) -> DataFrame:
    """Add per-group sums: `running` up to and including the current row, `totals` over the whole group.

    Both map an output column name to the expression to sum, which must not be null.
    """
    running_sums = _sum_exprs(running)
    total_sums = _sum_exprs(totals or {})
    group_window = Window.partitionBy(*group_by)
    sized = measure(df)
    if sized.fits_one_task:
        return sized.table.coalesce(1).withColumns(
            {
                name: expr.over(_running_window(group_by, order_by))
                for name, expr in running_sums.items()
            }
            | {name: expr.over(group_window) for name, expr in total_sums.items()}
        )

    range_partitioned_df = sized.table.repartitionByRange(*group_by, *order_by)
    partitioned_df = materialize(
        range_partitioned_df.withColumn(_SLICE_COL, spark_partition_id())
    )
    partition_keys = [_SLICE_COL, *group_by]
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*alias_columns(running_sums | total_sums))
        .withColumns(
            {name: _sum_preceding_slices(name, group_by) for name in running_sums}
            | {name: F.sum(name).over(group_window) for name in total_sums}
        )
    )
    cumulative_sums = {
        name: col(name) + expr.over(_running_window(partition_keys, order_by))
        for name, expr in running_sums.items()
    }
    return (
        join_lookup(partitioned_df, offsets_df, partition_keys, match_nulls=True)
        .withColumns(cumulative_sums)
        .drop(_SLICE_COL)
    )


def with_totals(
    df: DataFrame, group_by: Sequence[str], totals: Mapping[str, Operand]
) -> DataFrame:
    """Add group totals to every row, or grand totals if `group_by` is empty."""
    return with_aggregates(df, group_by, _sum_exprs(totals))


def with_aggregates(
    df: DataFrame, group_by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Like `with_totals`, for arbitrary aggregate expressions."""
    sized = measure(df)
    table = sized.table
    if sized.fits_one_task:
        group_window = Window.partitionBy(*group_by)
        return table.coalesce(1).withColumns(
            {name: expr.over(group_window) for name, expr in aggregates.items()}
        )
    if not group_by:
        return table.withColumns(
            {name: table.agg(expr).scalar() for name, expr in aggregates.items()}
        )
    return join_lookup(
        table,
        table.groupBy(*group_by).agg(*alias_columns(aggregates)),
        group_by,
        match_nulls=True,
    )


def with_row_keys(df: DataFrame, output_col: str) -> DataFrame:
    """Add a surrogate key that distinguishes duplicate rows and is independent of row order and partitioning.

    The key is a hash of the row's values and its index among its duplicates. Duplicates are counted and then
    regenerated, with large counts split into chunks across tasks.
    """
    num_copies = col("_copies")
    chunk_start = col("_first")
    chunks_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    chunks_df = chunks_df.withColumn(
        "_first", explode(sequence(lit(0), num_copies - 1, lit(_COPIES_PER_RUN)))
    )
    chunks_df = chunks_df.filter(num_copies <= _COPIES_PER_RUN).unionByName(
        repartition_evenly(chunks_df.filter(num_copies > _COPIES_PER_RUN))
    )
    exploded_df = chunks_df.withColumn(
        "_copy",
        explode(
            sequence(chunk_start, least(chunk_start + _COPIES_PER_RUN, num_copies) - 1)
        ),
    )
    return exploded_df.select(
        *df.columns,
        xxhash64(*df.columns, *map(isnull, df.columns), "_copy").alias(output_col),
    )


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: SortKeys, k: int, output_col: str
) -> DataFrame:
    """Keep each group's first `k` rows by `order_by`, numbered from 1 in `output_col`.

    For a small `k`, Spark limits every input partition to `k` rows per group before the shuffle, so a skewed
    group is never sent whole to one task. Above Spark's window group limit threshold, `with_row_number` is used.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(df, group_by, order_by, output_col).filter(
            col(output_col) <= k
        )
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return (
        df.withColumn(output_col, row_number)
        .filter(col(output_col) <= k)
        .withColumn(output_col, col(output_col).cast("long"))
    )


def sort_report(
    report_df: DataFrame, order_by: SortKeys, output_col: str = "sort_order"
) -> DataFrame:
    """Sort and number a small report with one row per column or category. For full datasets, use `with_row_number`."""
    return report_df.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
    ).orderBy(output_col)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values. Nulls sort lowest.

    This is an aggregation, so it is partially aggregated before the shuffle and also supports streaming.
    `extra_aggs` are additional aggregates over all of the key's rows.
    """
    extra_aggs = extra_aggs or {}
    value_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest"),
        *alias_columns(extra_aggs),
    )
    return latest_df.select(*keys, "_latest.*", *extra_aggs).select(
        *df.columns, *extra_aggs
    )


def _sum_exprs(operands: Mapping[str, Operand]) -> dict[str, Column]:
    return {name: F.sum(as_column(operand)) for name, operand in operands.items()}


def _running_window(group_by: Sequence[str], order_by: SortKeys) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _sum_preceding_slices(column: str, group_by: Sequence[str]) -> Column:
    """Sum `column` over the group's preceding partitions. The window is bounded, holding one row per partition."""
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(_SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))
