"""Reports of rates and shares per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import IntegralType

from stormledger.functions.numeric import percent, integer_divide, ratio, rounded_ratio
from stormledger.operators.ordering import with_running_totals
from stormledger.operators.reshape import explode_records, alias_columns, segment_counts


def indicator_breakdown(
    df: DataFrame,
    label_col: str,
    indicators: Mapping[str, str],
    means: Mapping[str, str],
) -> DataFrame:
    """Return, per label, the row count `n`, each 0/1 indicator's percentage of 1s, and each mean to two decimals.

    `indicators` and `means` map output names to source columns. Nulls are ignored separately for each metric.
    """

    def compute_mean(column: str) -> Column:
        if isinstance(df.schema[column].dataType, IntegralType):
            return rounded_ratio(F.sum(column), count(column), 2)
        return F.round(avg(column), 2)

    return df.groupBy(label_col).agg(
        count("*").alias("n"),
        *alias_columns(
            {
                name: percent(F.sum(column), count(column))
                for name, column in indicators.items()
            }
        ),
        *alias_columns({name: compute_mean(column) for name, column in means.items()}),
    )


def indicator_comparison(
    df: DataFrame, label_col: str, indicators: Mapping[str, str]
) -> DataFrame:
    """Return each indicator's percentage for labels 0 and 1, and the ratio of the unrounded rates (1 over 0)."""

    def compare_rates(name: str, column: str) -> dict[str, object]:
        label_0_values, label_1_values = (
            when(col(label_col) == label, col(column)) for label in (0, 1)
        )
        return {
            "indicator": name,
            "pct_0": percent(F.sum(label_0_values), count(label_0_values)),
            "pct_1": percent(F.sum(label_1_values), count(label_1_values)),
            "rate_ratio": ratio(avg(label_1_values), avg(label_0_values)),
        }

    return df.agg(
        explode_records(
            compare_rates(name, column) for name, column in indicators.items()
        )
    )


def concentration(df: DataFrame, grains: Mapping[str, str]) -> DataFrame:
    """Rank the areas of each grain by row count, with each area's share and cumulative share."""
    segments_df = segment_counts(
        df, {grain: col(column) for grain, column in grains.items()}, {"n": lit(True)}
    )
    counts_df = segments_df.toDF("grain", "area", "n").filter(isnotnull("area"))
    ranked_df = with_running_totals(
        counts_df,
        ["grain"],
        [desc("n"), "area"],
        running={"area_rank": 1, "_up_to": "n"},
        totals={"_all": "n"},
    )
    shares = {
        "area_share": ratio("n", "_all"),
        "cumulative_share": ratio("_up_to", "_all"),
    }
    return ranked_df.withColumns(shares).drop("_up_to", "_all")


def quantile_bands(
    counts_df: DataFrame, value_col: str, num_bands: int, output_col: str
) -> DataFrame:
    """Assign each distinct value a quantile band from 1 to `num_bands`, by the share of `n` strictly below it."""
    value_counts_df = counts_df.groupBy(value_col).agg(F.sum("n").alias("n"))
    cumulative_df = with_running_totals(
        value_counts_df, [], [value_col], running={"_up_to": "n"}, totals={"_all": "n"}
    )
    return cumulative_df.select(
        value_col,
        (1 + integer_divide((col("_up_to") - col("n")) * num_bands, "_all")).alias(
            output_col
        ),
    )


def with_subtotals(
    df: DataFrame, levels: Mapping[str, str], measures: Sequence[Column]
) -> DataFrame:
    """Roll up `measures` over a column hierarchy, coarsest first, with subtotals and a grand total.

    `levels` maps each `grain` to its column; the grand total's grain is 'all'. The grain distinguishes a
    subtotal from a group with a null key.
    """
    grains = ["all", *levels]
    depth = len(levels) - bit_count(grouping_id())
    rollup_df = df.rollup(*levels.values()).agg(
        get(lit(grains), depth).alias("grain"), *measures
    )
    return rollup_df.select(
        "grain", *(column for column in rollup_df.columns if column != "grain")
    )
