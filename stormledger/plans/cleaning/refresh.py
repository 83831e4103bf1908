"""Refresh the raw and clean tables from the intake and inspection feeds, one batch at a time."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from stormledger.operators import merge
from stormledger.operators.joins import join_lookup
from stormledger.operators.reshape import union_all
from stormledger.operators.sizing import measure
from stormledger.plans.cleaning.stage import (
    BASE_TABLE,
    write_clean_base,
    write_entity_tables,
)
from stormledger.plans.ingest.load import RAW_TABLE
from stormledger.plans.ingest.updates import (
    IN_LAST_BATCH,
    to_inspection_updates,
    upsert_latest_events,
    set_aside,
)
from stormledger.plans.quality.checks import check_entity_tables
from stormledger.plans.tables import (
    HOUSEHOLD_COLUMNS,
    LOCATION_COLUMNS,
    read_in_parallel,
    read_tables,
)
from stormledger.session import run_concurrently
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.replay import build_period_filters


def apply_event_batch(
    applications: DataFrame, inspections: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Merge a batch of events from each feed into the raw table, rerun cleaning, and return the four entity tables.

    The latest event per household and feed is stored. Stale events therefore never overwrite it, inspections are
    buffered until their application arrives, and the result matches a full rebuild regardless of batch boundaries.
    """
    latest_applications, latest_inspections, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: upsert_latest_events(
                applications, "submitted_at", warehouse, "refresh/latest_applications"
            ),
            lambda: upsert_latest_events(
                inspections, "inspected_at", warehouse, "refresh/latest_visits"
            ),
            lambda: set_aside(
                applications.filter(isnull("id")),
                warehouse,
                "refresh/applications_without_id",
            ),
            lambda: set_aside(
                inspections.filter(isnull("id")), warehouse, "refresh/visits_without_id"
            ),
        ],
    )
    intake_updates = measure(
        latest_applications.filter(IN_LAST_BATCH).select(
            "id", *LOCATION_COLUMNS, *HOUSEHOLD_COLUMNS
        )
    )
    applicant_ids = replace(
        intake_updates,
        table=intake_updates.table.select("id", lit(True).alias("_applies")),
    )
    all_inspections = join_lookup(
        latest_inspections, applicant_ids, ["id"], salted=False
    )
    inspection_updates = measure(
        to_inspection_updates(
            all_inspections.filter(col(IN_LAST_BATCH) | col("_applies"))
        ).drop("event_id")
    )

    def upsert(existing: DataFrame) -> DataFrame:
        inserts = merge.find_unmatched_events(
            intake_updates.table, existing, "id", screened=True
        )
        merged = union_all(
            [merge.update_matching(existing, intake_updates, "id"), inserts]
        )
        return merge.update_matching(merged, inspection_updates, "id")

    raw = merge.merge_with_bloom_filter(
        warehouse,
        RAW_TABLE,
        [intake_updates, inspection_updates],
        "id",
        upsert,
        adds_rows=True,
    )
    # A change in a state's median affects all of its imputed incomes, so the clean tables are fully rebuilt.
    return write_entity_tables(write_clean_base(raw, warehouse), warehouse)


def refresh_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the registrations, apply both feeds in batches, and return the clean base table."""
    warehouse = Warehouse.scratch(spark)
    raw = warehouse.replace(
        RAW_TABLE, read_in_parallel(spark, data_dir, "registrations")
    )
    tables = write_entity_tables(write_clean_base(raw, warehouse), warehouse)
    feeds = list(
        read_tables(spark, data_dir, "intake_events", "inspection_events").values()
    )
    for batch_filter in build_period_filters(feeds, "received_at"):
        tables = apply_event_batch(
            *(feed.filter(batch_filter) for feed in feeds), warehouse
        )
    checks = warehouse.report("validation", check_entity_tables(tables))
    if not checks.filter((col("check_name") == "row_count") & ~col("passed")).isEmpty():
        raise RuntimeError("The four tables differ in size after the last delivery.")
    return warehouse.read(BASE_TABLE)
