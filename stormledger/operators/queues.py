"""Case prioritization, visit scheduling and evaluation of prioritization policies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, rank, row_number

from stormledger.functions.numeric import integer_divide
from stormledger.operators.joins import join_aggregates, join_lookup
from stormledger.operators.ordering import SortKeys, with_row_number, top_k
from stormledger.operators.reshape import alias_columns, union_all
from stormledger.operators.sizing import measure


def top_cases_per_area(
    cases_df: DataFrame, area_cols: Sequence[str], priority_order: SortKeys, k: int
) -> DataFrame:
    """Return each area's `k` most urgent cases, with their `priority` and its case count, `waiting_in_area`."""
    area_counts_df = cases_df.groupBy(*area_cols).agg(
        count("*").alias("waiting_in_area")
    )
    return join_aggregates(
        top_k(cases_df, area_cols, priority_order, k, "priority"),
        area_counts_df,
        area_cols,
        "inner",
    )


def gain_curve(
    cases_df: DataFrame,
    policies: Mapping[str, SortKeys],
    gains: Mapping[str, Column],
    steps: int,
) -> DataFrame:
    """Return cumulative `visits` and gains for each `policy` and `step` from 1 to `steps`.

    Each step covers the first `step` / `steps` of all cases, rounded up.
    """
    sized_cases = measure(cases_df)
    step = integer_divide((col("_turn") - 1) * steps, max(sized_cases.rows, 1)) + 1
    metrics = {"visits": lit(1), **gains}
    all_steps_df = cases_df.sparkSession.range(1, steps + 1, numPartitions=1).toDF(
        "step"
    )

    def build_policy_visits(policy: str) -> DataFrame:
        visits_df = with_row_number(sized_cases, [], policies[policy], "_turn").select(
            step.alias("step"), *alias_columns(metrics)
        )
        return union_all([visits_df, all_steps_df]).withColumn("policy", lit(policy))

    cumulative_window = Window.partitionBy("policy").orderBy("step")
    return (
        union_all(map(build_policy_visits, policies))
        .groupBy("policy", "step")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(cumulative_window), lit(0))
                for name in metrics
            }
        )
    )


def schedule_visits(
    cases_df: DataFrame,
    area_col: str,
    neighbourhood_col: str,
    priority_order: SortKeys,
    need: Column,
    num_crews: int,
    visits_per_day: int,
) -> DataFrame:
    """Assign each case a 1-based `day_no`, `crew` and `stop`. A crew works in one area per day.

    Each area's queue is split, in priority order, into shifts of `visits_per_day` cases. Every area's first
    shift is scheduled ahead of the rest so that no area is starved. The remaining shifts are ordered by
    descending total `need` across areas, which maximizes the cumulative need covered by the end of each day.
    Within an area and day, cases are assigned to crews by `neighbourhood_col` to keep routes short.
    """
    if num_crews < 1 or visits_per_day < 1:
        raise ValueError("A plan needs at least one crew and one visit per day.")
    queue_df = with_row_number(cases_df, [area_col], priority_order, "_place")
    queue_df = queue_df.withColumn(
        "_shift", integer_divide(col("_place") - 1, visits_per_day)
    )
    shifts_df = queue_df.groupBy(area_col, "_shift").agg(
        F.sum(need.cast("decimal(28, 12)")).alias("_need")
    )
    ranked_shifts_df = with_row_number(
        shifts_df, [], [col("_shift") > 0, desc("_need"), area_col, "_shift"], "_turn"
    )

    # Each window partition holds at most one day's shifts or visits, so the number of crews bounds its size.
    area_day_window = Window.partitionBy("day_no", area_col).orderBy(
        neighbourhood_col, "_place"
    )
    first_crew = rank().over(Window.partitionBy("day_no").orderBy(area_col))
    shift_days_df = ranked_shifts_df.select(
        area_col,
        "_shift",
        (integer_divide(col("_turn") - 1, num_crews) + 1).alias("day_no"),
    )
    return (
        join_lookup(
            queue_df,
            shift_days_df.withColumn("_first_crew", first_crew),
            [area_col, "_shift"],
            match_nulls=True,
        )
        .withColumn("_visit", row_number().over(area_day_window).cast("long") - 1)
        .select(
            *cases_df.columns,
            "day_no",
            (col("_first_crew") + integer_divide("_visit", visits_per_day)).alias(
                "crew"
            ),
            (col("_visit") % visits_per_day + 1).alias("stop"),
        )
    )
