"""Measure the reliability of self-reported fields and inspection findings using households with multiple events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators.revisions import (
    change_rates,
    get_first_and_last_versions,
    flag_agreement,
)
from stormledger.plans.tables import (
    HOUSEHOLD_COLUMNS,
    LABEL,
    LOCATION_COLUMNS,
    read_table,
)

_INSPECTION_FLAGS = (
    LABEL,
    "destroyed",
    "flood_damage",
    "foundation_damage",
    "roof_damage",
)


def repeat_inspection_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement between a home's first and last inspections for each binary finding.

    Inter-rater agreement is a practical upper bound on how often a model can agree with inspectors.
    """
    visits = read_table(spark, data_dir, "inspection_events")
    version_pairs = get_first_and_last_versions(
        visits, "id", ["inspected_at", "event_id"], _INSPECTION_FLAGS
    )
    return flag_agreement(version_pairs, _INSPECTION_FLAGS).withColumnRenamed(
        "n", "households"
    )


def application_correction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change rate of each self-reported field among households that submitted a correction."""
    columns = (*LOCATION_COLUMNS, *HOUSEHOLD_COLUMNS)
    messages = read_table(spark, data_dir, "intake_events")
    version_pairs = get_first_and_last_versions(
        messages, "id", ["submitted_at", "event_id"], columns
    )
    return change_rates(version_pairs, columns).withColumnRenamed("n", "households")
