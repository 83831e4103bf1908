"""Validate the raw table against the data dictionary and check consistency across the four entity tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stormledger.functions.numeric import is_binary, is_positive
from stormledger.functions.text import is_full_match
from stormledger.operators import validate
from stormledger.operators.validate import ValidationRule
from stormledger.plans.tables import (
    AID_COLUMNS,
    AID_AMOUNTS,
    DAMAGE_AMOUNTS,
    ENTITY_COLUMNS,
    INCOME,
    LABEL,
    OWNER,
    RENTER,
    read_table,
    read_tables,
)

# Both labels and the income must be non-null after cleaning.
NOT_NULL_COLUMNS = (
    ("damage_assessment", LABEL),
    ("assistance_outcomes", "rental_assistance_eligible"),
    ("registrants", INCOME),
)

_FLAG_COLUMNS = (
    "special_needs",
    "home_owners_insurance",
    "flood_insurance",
    "primary_residence",
    "inspected",
    LABEL,
    "destroyed",
    "flood_damage",
    "foundation_damage",
    "roof_damage",
    "tsa_checked_in",
    *(column for column in AID_COLUMNS if column.endswith("_eligible")),
)
_UUID_PATTERN = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"

DATA_DICTIONARY_RULES = (
    ValidationRule("uuid", ["id"], lambda value: is_full_match(value, _UUID_PATTERN)),
    ValidationRule(
        "zip", ["damaged_zip_code"], lambda value: is_full_match(value, "[0-9]{5}")
    ),
    ValidationRule(
        "tenure", ["own_rent"], lambda value: value.isin(OWNER, RENTER, "Unknown")
    ),
    ValidationRule(
        "positive", ["household_composition", "census_block_id"], is_positive
    ),
    ValidationRule(
        "non_negative",
        [INCOME, "water_level", *DAMAGE_AMOUNTS, *AID_AMOUNTS],
        lambda value: (value == 0) | is_positive(value),
    ),
    ValidationRule("flag", _FLAG_COLUMNS, is_binary),
)

# Maps each amount column to the flag that indicates whether an amount is expected.
AMOUNT_TO_FLAG = {
    "water_level": "flood_damage",
    "foundation_damage_amount": "foundation_damage",
    "roof_damage_amount": "roof_damage",
    "rental_assistance_amount": "rental_assistance_eligible",
    "repair_amount": "repair_assistance_eligible",
    "replacement_amount": "replacement_assistance_eligible",
}


def check_entity_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check the four entity tables for mismatched row counts, duplicate ids and null labels or incomes."""
    return validate.check_tables(tables, "id", NOT_NULL_COLUMNS)


def validate_entity_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archived entity tables, returning one row per check with its observed value and pass/fail status."""
    return check_entity_tables(read_tables(spark, data_dir, *ENTITY_COLUMNS))


def entity_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find household ids that are missing or duplicated in any of the four entity tables."""
    count_columns = (
        "registrant_rows",
        "damage_rows",
        "assistance_rows",
        "location_rows",
    )
    tables = read_tables(spark, data_dir, *ENTITY_COLUMNS).values()
    return validate.find_key_mismatches(dict(zip(count_columns, tables)), "id")


def repeated_registration_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the raw table, distinguishing exact duplicates from conflicting records."""
    return validate.find_duplicate_keys(
        read_table(spark, data_dir, "registrations"), "id"
    )


def dictionary_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw column that violate the data dictionary rules."""
    return validate.count_rule_violations(
        read_table(spark, data_dir, "registrations"), DATA_DICTIONARY_RULES
    )


def structural_zero_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often filling null amounts with zero during cleaning is correct for inspected homes."""
    inspected = read_table(spark, data_dir, "registrations").filter(
        col("inspected") == 1
    )
    return validate.audit_missing_amounts(inspected, AMOUNT_TO_FLAG)
