"""Density histograms with a separate value range per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
    when,
)

from stormledger.functions.numeric import ratio
from stormledger.operators.ordering import with_aggregates


def density_histogram(
    counts_df: DataFrame, group: str, value: str, bins: int
) -> DataFrame:
    """Build an equal-width histogram per group, including empty bins. Input column `n` is each value's frequency.

    Bins are half-open, [start, end), except the last, which is closed. A group with a single distinct value uses
    the range [value - 0.5, value + 0.5]. Each group's densities integrate to 1.
    """
    padding = when(col("_least") == col("_greatest"), 0.5).otherwise(0.0)
    binned_df = (
        with_aggregates(
            counts_df,
            [group],
            {"_least": F.min(value), "_greatest": F.max(value), "_all": F.sum("n")},
        )
        .withColumns(
            {"_lo": col("_least") - padding, "_hi": col("_greatest") + padding}
        )
        .withColumn("_width", (col("_hi") - col("_lo")) / bins)
        .withColumn("_own_bin", _bin_index(col(value), bins))
    )
    # Explode each group's minimum value across all bins so that empty bins appear in the output.
    all_bins = sequence(lit(0).cast("long"), lit(bins - 1))
    output_bins = when(col(value).eqNullSafe(col("_least")), all_bins).otherwise(
        array("_own_bin")
    )
    index = col("bin")
    return (
        binned_df.withColumn("bin", explode(output_bins))
        .groupBy(group, "bin", "_lo", "_hi", "_width", "_all")
        .agg(F.sum(when(index == col("_own_bin"), col("n")).otherwise(0)).alias("n"))
        .select(
            group,
            "bin",
            _bin_edge(index).alias("bin_start"),
            when(index == bins - 1, col("_hi"))
            .otherwise(_bin_edge(index + 1))
            .alias("bin_end"),
            "n",
            ratio("n", col("_all") * col("_width")).alias("density"),
        )
    )


def _bin_edge(index: Column) -> Column:
    return col("_lo") + index * col("_width")


def _bin_index(value: Column, bins: int) -> Column:
    """Compute the bin index by division, falling back to counting edges when rounding error gives the wrong bin."""
    candidate = least(floor(ratio(value - col("_lo"), "_width")), lit(bins - 1))
    edge_count = size(
        F.filter(
            sequence(lit(0), lit(bins - 1)), lambda index: _bin_edge(index) <= value
        )
    )
    return when(
        (_bin_edge(candidate) <= value) & (value < _bin_edge(candidate + 1)), candidate
    ).otherwise(edge_count - 1)
