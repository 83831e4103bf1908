"""Wait time and backlog metrics, computed from case open and close events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    isnotnull,
    lead,
    product,
    sequence,
    struct,
    when,
)

from stormledger.functions.dates import MICROS_PER_DAY, micros_between, utc_date
from stormledger.functions.numeric import integer_divide, ratio
from stormledger.operators.joins import join_aggregates, join_on_key
from stormledger.operators.medians import group_medians
from stormledger.operators.reshape import explode_records
from stormledger.operators.sizing import materialize


def build_case_intervals(
    open_events: DataFrame, close_events: DataFrame, key: str, tie_break: Sequence[str]
) -> DataFrame:
    """Return each key's earliest row by `opened_at`, with the first `closed_at` at or after it, or null if still open.

    Rows with a null key or timestamp are ignored.
    """
    order_cols = ["opened_at", *tie_break]
    value_cols = [
        column for column in open_events.columns if column not in (key, *order_cols)
    ]
    cases = materialize(
        open_events.dropna(subset=[key, "opened_at"])
        .groupBy(key)
        .agg(F.min(struct(*order_cols, *value_cols)).alias("_first"))
        .select(key, "_first.*")
    )
    closed = (
        join_on_key(
            [close_events.select(key, "closed_at"), cases.select(key, "opened_at")], key
        )
        .filter(col("closed_at") >= col("opened_at"))
        .groupBy(key)
        .agg(F.min("closed_at").alias("closed_at"))
    )
    return cases.join(closed, key, "left")


def summarize_wait_times(intervals: DataFrame, group_col: str) -> DataFrame:
    """Return total and closed case counts per group, with the closed cases' mean, exact median and max wait in days."""
    waits = materialize(
        intervals.select(
            group_col,
            (micros_between("opened_at", "closed_at") / MICROS_PER_DAY).alias("days"),
        )
    )
    stats = waits.groupBy(group_col).agg(
        count("*").alias("cases"),
        count("days").alias("closed"),
        avg("days").alias("mean_wait_days"),
        F.max("days").alias("max_wait_days"),
    )
    return join_aggregates(
        stats, group_medians(waits, [group_col], "days"), [group_col]
    ).select(
        group_col,
        "cases",
        "closed",
        "mean_wait_days",
        col("median").alias("median_wait_days"),
        "max_wait_days",
    )


def survival_curve(intervals: DataFrame, group_col: str) -> DataFrame:
    """Return the cases at risk (`waiting`), cases `closed` and end-of-day survival per group and zero-based `wait_day`.

    Uses the Kaplan-Meier estimator. Open cases are right-censored at the latest open or close timestamp across
    all cases. Days on which no case is closed or censored are omitted.
    """
    intervals = materialize(intervals.select(group_col, "opened_at", "closed_at"))
    censor_time = intervals.agg(F.max(coalesce("closed_at", "opened_at"))).scalar()
    daily_counts = (
        intervals.withColumn(
            "watched", micros_between("opened_at", coalesce("closed_at", censor_time))
        )
        .groupBy(group_col, integer_divide("watched", MICROS_PER_DAY).alias("wait_day"))
        .agg(count("*").alias("ended"), count("closed_at").alias("closed"))
    )
    window = Window.partitionBy(group_col)
    survival = product(1 - ratio("closed", "waiting")).over(window.orderBy("wait_day"))
    return daily_counts.withColumn(
        "waiting", F.sum("ended").over(window.orderBy(desc("wait_day")))
    ).select(
        group_col, "wait_day", "waiting", "closed", survival.alias("share_left_waiting")
    )


def daily_backlog(intervals: DataFrame, group_col: str) -> DataFrame:
    """Return the cases `opened`, `closed` and the end-of-day backlog per group and UTC day, including days without events.

    Cases are aggregated by day first, so each window partition holds at most one row per calendar day.
    """
    events = intervals.select(
        group_col,
        explode_records(
            [
                {"day": utc_date("opened_at"), "opened": 1, "closed": 0},
                {"day": utc_date("closed_at"), "opened": 0, "closed": 1},
            ]
        ),
    )
    daily_counts = (
        events.filter(isnotnull("day"))
        .groupBy(group_col, "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    window = Window.partitionBy(group_col).orderBy("day")
    fill_end_date = coalesce(date_sub(lead("day").over(window), 1), "day")
    backlog = F.sum(col("opened") - col("closed")).over(window)
    is_event_day = col("report_date") == col("day")
    return (
        daily_counts.withColumns({"until": fill_end_date, "backlog": backlog})
        .withColumn("report_date", explode(sequence("day", "until")))
        .select(
            group_col,
            "report_date",
            *(
                when(is_event_day, col(column)).otherwise(0).alias(column)
                for column in ("opened", "closed")
            ),
            "backlog",
        )
    )
