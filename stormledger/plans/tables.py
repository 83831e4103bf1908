"""Column definitions, schemas and readers for the housing-aid tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stormledger.sources.files import Folder, require_path

STATE = "damaged_state_abbreviation"
LABEL = "habitability_repairs_required"
INCOME = "gross_income"
INCOME_IMPUTED = "gross_income_imputed"

# Registration export columns, in file order. Boolean fields are encoded as 0/1 integers.
# rpfvl and ppfvl are the inspector-assessed losses to real property and personal property.
RAW_COLUMNS = (
    "disaster_number",
    "damaged_city",
    STATE,
    "damaged_zip_code",
    "household_composition",
    INCOME,
    "special_needs",
    "own_rent",
    "residence_type",
    "home_owners_insurance",
    "flood_insurance",
    "inspected",
    "rpfvl",
    LABEL,
    "destroyed",
    "water_level",
    "high_water_location",
    "flood_damage",
    "foundation_damage",
    "foundation_damage_amount",
    "roof_damage",
    "roof_damage_amount",
    "tsa_eligible",
    "tsa_checked_in",
    "rental_assistance_eligible",
    "rental_assistance_amount",
    "repair_assistance_eligible",
    "repair_amount",
    "replacement_assistance_eligible",
    "replacement_amount",
    "sba_eligible",
    "renter_damage_level",
    "rental_assistance_end_date",
    "rental_resource_city",
    "rental_resource_state_abbreviation",
    "rental_resource_zip_code",
    "primary_residence",
    "personal_property_eligible",
    "ppfvl",
    "census_block_id",
    "id",
    "census_year",
)

# Raw columns grouped by subject: location, self-reported household data, inspection findings and aid outcomes.
LOCATION_COLUMNS = (
    "disaster_number",
    "damaged_city",
    STATE,
    "damaged_zip_code",
    "census_block_id",
    "census_year",
)
HOUSEHOLD_COLUMNS = (
    "household_composition",
    INCOME,
    "special_needs",
    "own_rent",
    "residence_type",
    "home_owners_insurance",
    "flood_insurance",
    "primary_residence",
)
FINDING_COLUMNS = (
    LABEL,
    "destroyed",
    "water_level",
    "flood_damage",
    "foundation_damage",
    "foundation_damage_amount",
    "roof_damage",
    "roof_damage_amount",
    "rpfvl",
    "ppfvl",
)
AID_COLUMNS = (
    "tsa_eligible",
    "tsa_checked_in",
    "rental_assistance_eligible",
    "rental_assistance_amount",
    "repair_assistance_eligible",
    "repair_amount",
    "replacement_assistance_eligible",
    "replacement_amount",
    "sba_eligible",
    "renter_damage_level",
    "personal_property_eligible",
)

DAMAGE_AMOUNTS = ("foundation_damage_amount", "roof_damage_amount", "rpfvl", "ppfvl")
AID_AMOUNTS = ("rental_assistance_amount", "repair_amount", "replacement_amount")

# Columns of the four entity tables produced by cleaning, excluding their shared first column, the join key id.
ENTITY_COLUMNS = {
    "registrants": (*HOUSEHOLD_COLUMNS[:2], INCOME_IMPUTED, *HOUSEHOLD_COLUMNS[2:]),
    "damage_assessment": ("inspected", *FINDING_COLUMNS),
    "assistance_outcomes": AID_COLUMNS,
    "locations": LOCATION_COLUMNS,
}

# Tenure values used by reports and models, and the residence types that are one-hot encoded.
OWNER, RENTER = "Owner", "Renter"
RESIDENCE_TYPES = {
    "res_house": "House/Duplex",
    "res_apartment": "Apartment",
    "res_mobile": "Mobile Home",
    "res_townhouse": "Townhouse",
}

HOUSEHOLD_FEATURES = (
    "household_composition",
    INCOME,
    INCOME_IMPUTED,
    "special_needs",
    "is_owner",
    *RESIDENCE_TYPES,
    "home_owners_insurance",
    "flood_insurance",
    "primary_residence",
)
DAMAGE_FEATURES = (
    "water_level",
    "flood_damage",
    "foundation_damage",
    "foundation_damage_amount",
    "roof_damage",
    "roof_damage_amount",
    "rpfvl",
    "ppfvl",
    "destroyed",
)
FEATURE_COLUMNS = ("target", *HOUSEHOLD_FEATURES, *DAMAGE_FEATURES, "state")

_STRING_COLUMNS = (
    "id",
    "damaged_city",
    STATE,
    "damaged_zip_code",
    "own_rent",
    "residence_type",
    "high_water_location",
    "renter_damage_level",
    "rental_resource_city",
    "rental_resource_state_abbreviation",
    "rental_resource_zip_code",
    "state",
    "zip_code",
    "file_name",
    "line",
)
_DOUBLE_COLUMNS = (
    *DAMAGE_AMOUNTS,
    *AID_AMOUNTS,
    "repair_probability",
    "predicted_loss_log",
    "actual_loss",
)
_TIMESTAMP_COLUMNS = (
    "rental_assistance_end_date",
    "submitted_at",
    "first_submitted_at",
    "inspected_at",
    "received_at",
    "registered_at",
)

_ROW_GROUP_MIB = 128


def build_schema(columns: Sequence[str]) -> StructType:
    """Build the schema for the given columns. Income is a long before median imputation and a double after it."""
    column_types: dict[str, DataType] = {
        **dict.fromkeys(_STRING_COLUMNS, StringType()),
        **dict.fromkeys(_DOUBLE_COLUMNS, DoubleType()),
        **dict.fromkeys(_TIMESTAMP_COLUMNS, TimestampType()),
        INCOME: DoubleType() if INCOME_IMPUTED in columns else LongType(),
    }
    return StructType(
        [
            StructField(column, column_types.get(column, LongType()))
            for column in columns
        ]
    )


SCHEMAS = {
    "registrations": build_schema(RAW_COLUMNS),
    "registration_lines": build_schema(("line_id", "file_name", "line_no", "line")),
    "intake_events": build_schema(
        (
            "event_id",
            "id",
            "submitted_at",
            "received_at",
            *LOCATION_COLUMNS,
            *HOUSEHOLD_COLUMNS,
        )
    ),
    "inspection_events": build_schema(
        (
            "event_id",
            "id",
            "inspected_at",
            "received_at",
            "disaster_number",
            STATE,
            *FINDING_COLUMNS,
        )
    ),
    **{
        name: build_schema(("id", *columns)) for name, columns in ENTITY_COLUMNS.items()
    },
    "ml_features": build_schema(("row_id", *FEATURE_COLUMNS)),
    "scored_cases": build_schema(
        (
            *(
                "case_id",
                "registered_at",
                "disaster_number",
                "state",
                "zip_code",
                "own_rent",
                INCOME,
            ),
            *(
                "repair_probability",
                "predicted_repairs",
                "predicted_loss_log",
                "actual_repairs",
                "actual_loss",
            ),
        )
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with its declared schema, failing fast if it is missing."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        require_path(spark, f"{data_dir}/{table_name}.parquet")
    )


def read_in_parallel(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table like `read_table`, repartitioning small inputs for full rewrites or expensive per-row work.

    A small single-file table may have only one row group, so one task would process it and write a single file
    for the next step too. Such tables are repartitioned across the cores; others keep their partitioning.
    """
    df = read_table(spark, data_dir, table_name)
    size_mib = Folder(spark, f"{data_dir}/{table_name}.parquet").file_bytes() // 2**20
    return (
        df.repartition(min(size_mib, spark.sparkContext.defaultParallelism))
        if 1 < size_mib < _ROW_GROUP_MIB
        else df
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read the given tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in table_names}
