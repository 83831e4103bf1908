"""Cleaning rules for filtering registrations and imputing missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from stormledger.operators.clean import (
    fill_nulls_with_zero,
    impute_by_group,
    filter_eligible,
)
from stormledger.operators.medians import group_medians
from stormledger.operators.sketches import approx_quantiles
from stormledger.plans.tables import (
    AID_COLUMNS,
    AID_AMOUNTS,
    DAMAGE_AMOUNTS,
    ENTITY_COLUMNS,
    INCOME,
    LABEL,
    STATE,
)

# Columns that are empty in nearly every row and carry no information about a household's need.
SPARSE_COLUMNS = (
    "high_water_location",
    "rental_assistance_end_date",
    "rental_resource_city",
    "rental_resource_state_abbreviation",
    "rental_resource_zip_code",
)

# Inspection measurements where null means zero rather than unknown.
MEASURED_FINDINGS = ("water_level", *DAMAGE_AMOUNTS)

BASE_COLUMNS = (
    *(
        "id",
        "disaster_number",
        "census_block_id",
        "census_year",
        "damaged_city",
        STATE,
        "damaged_zip_code",
    ),
    *ENTITY_COLUMNS["registrants"],
    *ENTITY_COLUMNS["damage_assessment"],
    *AID_COLUMNS,
)


def required_row_conditions() -> dict[str, Column]:
    """Return the conditions a registration must meet to be used for training, keyed by rejection reason."""
    return {
        "not_inspected": col("inspected") == 1,
        "no_label": isnotnull(LABEL),
        "no_id": isnotnull("id"),
        "no_state": isnotnull(STATE),
        "no_residence_status": isnotnull("primary_residence"),
    }


def drop_unusable_data(raw: DataFrame) -> DataFrame:
    """Drop ineligible rows and sparse columns, leaving the remaining values unchanged."""
    return filter_eligible(raw, required_row_conditions()).drop(*SPARSE_COLUMNS)


def compute_state_income_medians(
    raw: DataFrame, rank_error: float | None = None
) -> DataFrame:
    """Compute the median positive income per state over all applicants, inspected or not.

    The medians are exact unless `rank_error` is set, as a fraction of the state's income count.
    """
    reported = raw.filter(col(INCOME) > 0)
    if rank_error is None:
        medians = group_medians(reported, [STATE], INCOME)
    else:
        medians = approx_quantiles(
            reported, [STATE], INCOME, [0.5], rank_error
        ).withColumnRenamed("estimate", "median")
    return medians.select(
        STATE, col("median").alias("median_income"), col("n").alias("income_rows")
    )


def clean(raw: DataFrame, medians: DataFrame) -> DataFrame:
    """Keep eligible rows, fill null amounts with 0, and impute unreported incomes with the state median."""
    filled = fill_nulls_with_zero(
        drop_unusable_data(raw), (*MEASURED_FINDINGS, *AID_AMOUNTS)
    )
    median_lookup = medians.select(STATE, "median_income")
    return impute_by_group(
        filled, INCOME, STATE, median_lookup, "median_income"
    ).select(*BASE_COLUMNS)
