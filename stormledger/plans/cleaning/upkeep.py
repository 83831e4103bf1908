"""Maintenance jobs for the clean stage: funnel reporting, table pruning, denormalization and name standardization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators.clean import eligibility_funnel
from stormledger.operators.joins import join_on_key
from stormledger.operators.spelling import cluster_spellings
from stormledger.plans.cleaning import rules
from stormledger.plans.tables import STATE, read_in_parallel, read_table, read_tables
from stormledger.sources.warehouse import Warehouse


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows kept and removed by cleaning, per state and rejection reason."""
    outcomes = eligibility_funnel(
        read_table(spark, data_dir, "registrations"),
        STATE,
        rules.required_row_conditions(),
    )
    return outcomes.withColumnsRenamed({STATE: "state", "share": "share_of_state"})


def drop_unusable_data_in_place(warehouse: Warehouse, name: str) -> DataFrame:
    """Overwrite a stored registrations table, dropping its ineligible rows and sparse columns."""
    return warehouse.replace(name, rules.drop_unusable_data(warehouse.read(name)))


def replace_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, prune it in place twice to simulate a rerun, and read it back by name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "registrations", read_in_parallel(spark, data_dir, "registrations")
    )
    drop_unusable_data_in_place(warehouse, "registrations")
    drop_unusable_data_in_place(warehouse, "registrations")
    return warehouse.read("registrations")


def rejoin_entity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four entity tables into one wide record per household."""
    tables = read_tables(
        spark,
        data_dir,
        "locations",
        "registrants",
        "damage_assessment",
        "assistance_outcomes",
    )
    return join_on_key(list(tables.values()), "id")


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to its standard name within each state."""
    registrations = read_table(spark, data_dir, "registrations").withColumnRenamed(
        STATE, "state"
    )
    return cluster_spellings(registrations, "state", "damaged_city")
