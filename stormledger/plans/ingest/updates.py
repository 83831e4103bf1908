"""Incrementally update stored tables from the intake and inspection feeds.

Events may arrive in multiple batches, out of order and more than once. The latest event per household is tracked in a
separate state table, so a late-arriving older event never overwrites a newer one.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit

from stormledger.operators import merge
from stormledger.operators.ordering import latest_per_key
from stormledger.operators.sizing import measure
from stormledger.plans.tables import (
    FINDING_COLUMNS,
    HOUSEHOLD_COLUMNS,
    LOCATION_COLUMNS,
    read_in_parallel,
    read_table,
)
from stormledger.session import run_concurrently
from stormledger.sources.warehouse import Warehouse

APPLICATIONS = "applications"
INSPECTION_STATUS = "inspection_status"
IN_LAST_BATCH = "in_last_delivery"


def get_latest_events(
    events: DataFrame, event_time: str, aggregates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the latest event per household, ordered by event time (nulls are oldest), then by event id."""
    return latest_per_key(
        events.filter(isnotnull("id")), ["id"], [event_time, "event_id"], aggregates
    )


def upsert_latest_events(
    batch: DataFrame, event_time: str, warehouse: Warehouse, name: str
) -> DataFrame:
    """Upsert a batch into the state table of latest events per household and return the table.

    The `IN_LAST_BATCH` column flags households with any event in the batch, even one older than the stored event.
    """
    events = batch.withColumn("_is_new", lit(True))
    if warehouse.has(name):
        events = events.unionByName(
            warehouse.read(name).drop(IN_LAST_BATCH).withColumn("_is_new", lit(False))
        )
    return warehouse.replace(
        name,
        get_latest_events(events, event_time, {IN_LAST_BATCH: F.max("_is_new")}).drop(
            "_is_new"
        ),
    )


def set_aside(messages: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Add unprocessable messages to the quarantine table `name` and deduplicate it."""
    quarantined = (
        messages.unionByName(warehouse.read(name)) if warehouse.has(name) else messages
    )
    return warehouse.replace(name, quarantined.distinct())


def to_inspection_updates(visits: DataFrame) -> DataFrame:
    """Convert each inspection visit into an update for its household's rows."""
    return visits.select(
        "id", lit(1).cast("long").alias("inspected"), *FINDING_COLUMNS, "event_id"
    )


def store_applications(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Initialize the applications table from the raw table."""
    defaults = {"event_id": lit(None).cast("long"), "origin": lit("kept")}
    return warehouse.replace(
        APPLICATIONS,
        raw.select("id", *LOCATION_COLUMNS, *HOUSEHOLD_COLUMNS).withColumns(defaults),
    )


def apply_intake(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert new and corrected applications into the stored table. Messages with a null id are quarantined."""

    def upsert() -> DataFrame:
        latest = _filter_last_batch(
            upsert_latest_events(
                messages, "submitted_at", warehouse, "latest_applications"
            )
        )
        changes = measure(
            latest.select("id", *LOCATION_COLUMNS, *HOUSEHOLD_COLUMNS, "event_id")
        )
        merge_fn = partial(merge.upsert, changes=changes, key="id")
        return merge.merge_with_bloom_filter(
            warehouse, APPLICATIONS, [changes], "id", merge_fn, adds_rows=True
        )

    quarantine_null_ids = partial(
        set_aside, messages.filter(isnull("id")), warehouse, "applications_without_id"
    )
    return run_concurrently(warehouse.spark, [upsert, quarantine_null_ids])[0]


def store_inspection_status(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Initialize the inspection status table with each registration's findings from the raw table."""
    status = raw.select(
        "id", "inspected", *FINDING_COLUMNS, lit(None).cast("long").alias("event_id")
    )
    return warehouse.replace(INSPECTION_STATUS, status)


def apply_inspections(visits: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update each household's stored rows with its latest findings. Visits with unmatched ids are quarantined."""
    latest = _filter_last_batch(
        upsert_latest_events(visits, "inspected_at", warehouse, "latest_visits")
    )
    changes = measure(to_inspection_updates(latest))
    merge_fn = partial(merge.update_matching, changes=changes, key="id")
    merged = merge.merge_with_bloom_filter(
        warehouse, INSPECTION_STATUS, [changes], "id", merge_fn
    )
    set_aside(
        merge.find_unmatched_events(visits, merged, "id"),
        warehouse,
        "visits_without_registration",
    )
    return merged


def merge_intake_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the intake feed twice to simulate redelivery, and return the applications table."""
    warehouse = Warehouse.scratch(spark)
    messages = read_table(spark, data_dir, "intake_events")
    store_applications(read_in_parallel(spark, data_dir, "registrations"), warehouse)
    apply_intake(messages, warehouse)
    return apply_intake(messages, warehouse)


def merge_inspection_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the inspection feed twice to simulate redelivery, and return the inspection status table."""
    warehouse = Warehouse.scratch(spark)
    visits = read_table(spark, data_dir, "inspection_events")
    store_inspection_status(
        read_in_parallel(spark, data_dir, "registrations"), warehouse
    )
    apply_inspections(visits, warehouse)
    return apply_inspections(visits, warehouse)


def _filter_last_batch(latest_events: DataFrame) -> DataFrame:
    """Filter the latest events to households that appeared in the last batch."""
    return latest_events.filter(IN_LAST_BATCH)
