"""Analysis stage: build four reports, their chart data and the feature matrix from the entity tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from stormledger.functions.numeric import is_binary, ratio
from stormledger.operators.joins import (
    JoinSide,
    aggregate_join,
    left_join_to_base,
    in_inner_join,
    split_hot_keys,
)
from stormledger.operators.ordering import with_totals
from stormledger.operators.reshape import union_all
from stormledger.operators.sizing import materialize, materialize_parquet
from stormledger.plans.features.matrix import (
    build_matrix,
    join_household_tables,
    write_matrix,
)
from stormledger.plans.reports import incomes, repairs
from stormledger.plans.tables import (
    INCOME,
    INCOME_IMPUTED,
    LABEL,
    OWNER,
    RENTER,
    STATE,
    read_tables,
)
from stormledger.session import run_concurrently
from stormledger.sources.warehouse import Warehouse

ANALYSED_TABLES = ("registrants", "damage_assessment", "locations")

_HOUSEHOLD_DIMENSIONS = ("own_rent", INCOME, INCOME_IMPUTED)


@dataclass(frozen=True)
class _JoinedTables:
    """The inner join of the three tables, with label counts `n` by state and by household segment."""

    homes: DataFrame
    by_state: DataFrame
    by_household: DataFrame


def analysis_stage(
    partitions: Sequence[Mapping[str, DataFrame]], warehouse: Warehouse
) -> DataFrame:
    """Write the reports and the feature matrix, and return a summary with one metric per report and segment.

    `partitions` must have disjoint ids, as returned by `Warehouse.read_alike`. Each table is shuffled by id once.
    The metrics are repair rate by state, mean loss and median income by label, mean income by tenure,
    and the percentage of feature matrix rows in each class.
    """
    damage_df = union_all(partition["damage_assessment"] for partition in partitions)

    def write_damage_reports() -> DataFrame:
        warehouse.report(
            "damage_type_breakdown", repairs.build_damage_report(damage_df)
        )
        warehouse.report(
            "damage_type_comparison", repairs.build_damage_chart_data(damage_df)
        )
        loss_stats_df = damage_df.groupBy(LABEL).agg(
            count("*").alias("n"), avg("rpfvl").alias("mean_loss")
        )
        return materialize(
            _to_summary_rows(loss_stats_df, "damage", LABEL, "n", col("mean_loss"))
        )

    return union_all(
        run_concurrently(
            warehouse.spark,
            [
                lambda: _write_joined_reports(
                    _join_entity_tables(partitions), warehouse
                ),
                write_damage_reports,
            ],
        )
    )


def analysis_reports_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis stage on the archived tables and return its summary."""
    return analysis_stage(
        [read_tables(spark, data_dir, *ANALYSED_TABLES)], Warehouse.scratch(spark)
    )


def _join_entity_tables(
    partitions: Sequence[Mapping[str, DataFrame]],
) -> list[_JoinedTables]:
    """Join non-skewed ids once for all reports, and aggregate hot keys separately to avoid join fan-out."""
    main_partition, *hot_partitions = (
        [partition[name] for name in ANALYSED_TABLES] for partition in partitions
    )
    (registrants_df, damage_df, locations_df), *hot_splits = split_hot_keys(
        main_partition, "id"
    )
    right_tables = {
        "_household": registrants_df,
        "_place": locations_df.select("id", STATE),
    }
    joined_df = materialize_parquet(
        left_join_to_base(damage_df.drop("inspected"), right_tables, "id")
    )
    row_count = count("*").alias("n")
    non_skewed_result = _JoinedTables(
        joined_df.filter(in_inner_join(list(right_tables))),
        joined_df.filter(in_inner_join(["_place"], ignoring=["_household"]))
        .groupBy(STATE, LABEL)
        .agg(row_count),
        joined_df.filter(in_inner_join(["_household"], ignoring=["_place"]))
        .groupBy(*_HOUSEHOLD_DIMENSIONS, LABEL)
        .agg(row_count),
    )
    return [
        non_skewed_result,
        *(_join_hot_ids(*tables) for tables in (*hot_splits, *hot_partitions)),
    ]


def _join_hot_ids(
    registrants_df: DataFrame, damage_df: DataFrame, locations_df: DataFrame
) -> _JoinedTables:
    label_side = JoinSide(damage_df, by=[LABEL])
    return _JoinedTables(
        join_household_tables(registrants_df, damage_df, locations_df),
        aggregate_join([JoinSide(locations_df, by=[STATE]), label_side], "id"),
        aggregate_join(
            [JoinSide(registrants_df, by=_HOUSEHOLD_DIMENSIONS), label_side], "id"
        ),
    )


def _write_joined_reports(
    join_results: Sequence[_JoinedTables], warehouse: Warehouse
) -> DataFrame:
    row_count, income = col("n"), col(INCOME)
    count_aggs = [
        F.sum(row_count).alias("total"),
        F.sum(row_count * col(LABEL)).alias("repairs_needed"),
    ]
    households_df = union_all(result.by_household for result in join_results)

    def write_state_report() -> DataFrame:
        states_df = (
            union_all(result.by_state for result in join_results)
            .groupBy(col(STATE).alias("state"))
            .agg(*count_aggs)
        )
        report_df = repairs.build_state_report(
            states_df.filter(col("total") >= repairs.MIN_HOMES)
        )
        saved_df = warehouse.report("repair_rate_by_state", report_df)
        return _to_summary_rows(
            saved_df,
            "state",
            "state",
            "total",
            ratio(100 * col("repairs_needed"), "total"),
        )

    def write_income_reports() -> DataFrame:
        income_groups = households_df.filter(incomes.has_reported_income()).groupBy(
            INCOME, col(LABEL).alias("repairs_required")
        )
        counts_df = materialize(income_groups.agg(F.sum(row_count).alias("n")))
        has_valid_label = is_binary("repairs_required")
        medians_df = materialize(incomes.income_medians(counts_df))
        warehouse.report("income_median_by_label", medians_df.filter(has_valid_label))
        warehouse.report(
            "income_density_histogram",
            incomes.income_densities(counts_df.filter(has_valid_label)),
        )
        return _to_summary_rows(
            medians_df, "income", "repairs_required", "n", col("median_income")
        )

    def write_tenure_report() -> DataFrame:
        mean_income = ratio(
            F.sum(row_count * income), F.sum(when(income.isNotNull(), row_count))
        ).alias("avg_income")
        tenures_df = (
            households_df.filter(col("own_rent").isin(OWNER, RENTER))
            .groupBy("own_rent")
            .agg(*count_aggs, mean_income)
        )
        tenures_df = materialize(tenures_df)
        warehouse.report(
            "repair_rate_by_tenure", repairs.build_tenure_report(tenures_df)
        )
        return _to_summary_rows(
            tenures_df, "tenure", "own_rent", "total", col("avg_income")
        )

    def write_features() -> DataFrame:
        write_matrix(
            union_all(build_matrix(result.homes) for result in join_results), warehouse
        )
        class_balance_df = with_totals(
            warehouse.read("reports/class_balance"), [], {"rows": "n"}
        )
        return _to_summary_rows(
            class_balance_df, "features", "target", "n", ratio(100 * row_count, "rows")
        )

    return union_all(
        run_concurrently(
            warehouse.spark,
            [
                write_features,
                write_income_reports,
                write_state_report,
                write_tenure_report,
            ],
        )
    )


def _to_summary_rows(
    df: DataFrame, report_name: str, segment_col: str, count_col: str, metric: Column
) -> DataFrame:
    return df.select(
        lit(report_name).alias("report"),
        col(segment_col).cast("string").alias("segment"),
        col(count_col).alias("n"),
        metric.alias("figure"),
    )
