"""The clean stage: normalize the raw table into four entity tables, then export and validate them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stormledger.operators.clean import split_columns
from stormledger.operators.joins import JoinSide, aggregate_join
from stormledger.operators.profile import column_summary
from stormledger.operators.reshape import union_all
from stormledger.operators.sizing import measure
from stormledger.plans.cleaning import rules
from stormledger.plans.ingest.publishing import publish_tables
from stormledger.plans.quality.checks import check_entity_tables
from stormledger.plans.tables import (
    ENTITY_COLUMNS,
    INCOME_IMPUTED,
    LABEL,
    STATE,
    read_in_parallel,
    read_table,
)
from stormledger.session import hot_key_rows, run_concurrently
from stormledger.sources.parquet import BucketSpec
from stormledger.sources.warehouse import Warehouse

MEDIANS_TABLE = "state_income_medians"
BASE_TABLE = "clean_base"


@dataclass(frozen=True)
class CleaningSettings:
    """Options for very large tables.

    With `buckets`, the base table is shuffled by id once, and the four entity tables then join without a shuffle.
    Skewed ids with too many rows for a bucket are stored separately.
    With `median_rank_error`, the income medians are approximated in a single pass.
    """

    buckets: int | None = None
    median_rank_error: float | None = None


def clean_stage(
    raw: DataFrame,
    warehouse: Warehouse,
    settings: CleaningSettings = CleaningSettings(),
) -> dict[str, DataFrame]:
    """Write, export, validate and return the four entity tables. Failed checks are reported but do not raise."""
    buckets = _id_buckets(raw, settings.buckets)
    base = write_clean_base(raw, warehouse, settings.median_rank_error, buckets)
    tables = write_entity_tables(base, warehouse, buckets=buckets)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.report("validation", check_entity_tables(tables)),
            lambda: report_cleaning_counts(raw, base, warehouse),
            lambda: publish_tables(warehouse.spark, tables, warehouse.root),
        ],
    )
    return tables


def write_clean_base(
    raw: DataFrame,
    warehouse: Warehouse,
    median_rank_error: float | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Write the income medians and the clean base table, and return the base table."""
    medians = warehouse.build(
        MEDIANS_TABLE,
        lambda: rules.compute_state_income_medians(raw, median_rank_error),
    )
    return warehouse.build(BASE_TABLE, lambda: rules.clean(raw, medians), buckets)


def write_entity_tables(
    base: DataFrame,
    warehouse: Warehouse,
    names: Sequence[str] = tuple(ENTITY_COLUMNS),
    buckets: BucketSpec | None = None,
) -> dict[str, DataFrame]:
    """Split the clean base table by column group, then write and return the named entity tables."""
    entity_tables = split_columns(base, "id", ENTITY_COLUMNS)
    writes = [
        partial(warehouse.build, name, partial(entity_tables.get, name), buckets)
        for name in names
    ]
    return dict(zip(names, run_concurrently(warehouse.spark, writes)))


def report_cleaning_counts(
    raw: DataFrame, base: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Report the number of raw rows kept and removed by cleaning."""
    kept_count = count("*")
    removed_count = raw.agg(count("*")).scalar() - col("kept_rows")
    return warehouse.report(
        "cleaning",
        base.agg(kept_count.alias("kept_rows")).withColumn(
            "removed_rows", removed_count
        ),
    )


def state_income_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the exact median income per state, used to impute unreported incomes."""
    medians = rules.compute_state_income_medians(
        read_table(spark, data_dir, "registrations")
    )
    return Warehouse.scratch(spark).replace(MEDIANS_TABLE, medians)


def clean_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the inspected, labelled households with missing values imputed."""
    warehouse = Warehouse.scratch(spark)
    raw = read_in_parallel(spark, data_dir, "registrations")
    base = write_clean_base(raw, warehouse)
    report_cleaning_counts(raw, base, warehouse)
    return base


def clean_and_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean stage and profile each column of the four stored entity tables."""
    warehouse = Warehouse.scratch(spark)
    tables = clean_stage(read_table(spark, data_dir, "registrations"), warehouse)
    duplicate_counts = (
        warehouse.read("reports/validation")
        .filter(col("check_name") == "unique_key")
        .select("table_name", col("observed").alias("repeated_ids"))
    )
    column_stats = union_all(
        column_summary(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    return column_stats.join(duplicate_counts, "table_name").select(
        "table_name",
        "column_name",
        "row_count",
        "repeated_ids",
        "null_count",
        "mean_value",
    )


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop after two of the four entity tables, restart, and reconcile counts by state."""
    raw = read_table(spark, data_dir, "registrations")
    stopped = Warehouse.scratch(spark)
    write_entity_tables(
        write_clean_base(raw, stopped), stopped, list(ENTITY_COLUMNS)[:2]
    )

    restarted = Warehouse(spark, stopped.root.path, stopped.run_id)
    tables = clean_stage(raw, restarted)
    checks = restarted.read("reports/validation")
    if not checks.filter((col("check_name") == "row_count") & ~col("passed")).isEmpty():
        raise RuntimeError("The four tables differ in size after the restart.")
    return reconcile_row_counts(restarted.read(BASE_TABLE), tables)


def reconcile_row_counts(base: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return per-state row counts for the base table, `locations`, and `locations` joined to `damage_assessment`."""
    locations = tables["locations"]
    damage = tables["damage_assessment"]
    sides = [
        JoinSide(locations, by=[STATE]),
        JoinSide(damage, sums={"repairs_needed": col(LABEL)}),
    ]
    counts = union_all(
        [
            base.select(
                STATE,
                lit(1).alias("base_rows"),
                col(INCOME_IMPUTED).alias("imputed_rows"),
            ),
            locations.select(STATE, lit(1).alias("place_rows")),
            aggregate_join(sides, "id", count_as="joined_rows"),
        ]
    )
    sums = [F.sum(column).alias(column) for column in counts.columns if column != STATE]
    return counts.groupBy(col(STATE).alias("state")).agg(*sums)


def _id_buckets(raw: DataFrame, num_buckets: int | None) -> BucketSpec | None:
    if num_buckets is None:
        return None
    id_counts = rules.drop_unusable_data(raw).groupBy("id").count()
    return BucketSpec(
        "id",
        num_buckets,
        measure(
            id_counts.filter(col("count") >= hot_key_rows(raw.sparkSession)).select(
                "id"
            )
        ),
    )
