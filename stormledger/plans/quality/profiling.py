"""Exact and approximate profiling of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stormledger.functions.numeric import is_finite
from stormledger.operators import profile, sketches
from stormledger.plans.cleaning.rules import compute_state_income_medians
from stormledger.plans.tables import LABEL, RAW_COLUMNS, STATE, read_table

# Columns whose distributions are profiled after every load: three applicant attributes and both labels.
KEY_COLUMNS = ("own_rent", "residence_type", STATE, "rental_assistance_eligible", LABEL)

PREVIEW_ROWS = 3

# Maximum rank error of approximate quantiles, as a fraction of the group's row count.
RANK_ERROR = 0.001
LOSS_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row and column counts."""
    return profile.table_shape(read_table(spark, data_dir, "registrations"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the three registrations with the lowest ids, transposed to one row per column."""
    raw = read_table(spark, data_dir, "registrations")
    cutoff_id = (
        raw.select("id")
        .dropna()
        .orderBy("id")
        .limit(PREVIEW_ROWS)
        .agg(F.max("id"))
        .scalar()
    )
    return profile.preview_rows(
        raw.filter(col("id") <= cutoff_id), PREVIEW_ROWS, order_by=["id", *RAW_COLUMNS]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, null count, distinct count and numeric range of every raw column."""
    return profile.column_profile(read_table(spark, data_dir, "registrations"))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw columns that contain nulls, by descending null count."""
    return profile.null_audit(read_table(spark, data_dir, "registrations"))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each column in `KEY_COLUMNS`, with their shares."""
    return profile.value_distribution(
        read_table(spark, data_dir, "registrations"), KEY_COLUMNS
    )


def approx_state_income_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's median positive income in a single pass, with a rank error of at most `RANK_ERROR`."""
    medians = compute_state_income_medians(
        read_table(spark, data_dir, "registrations"), RANK_ERROR
    )
    return medians.select(
        col(STATE).alias("state"),
        "income_rows",
        col("median_income").alias("approx_median"),
    )


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper-tail quantiles of positive building and personal property losses per disaster."""
    losses = (
        read_table(spark, data_dir, "registrations")
        .filter(col("inspected") == 1)
        .unpivot("disaster_number", ["rpfvl", "ppfvl"], "measure", "loss")
        .filter((col("loss") > 0) & is_finite("loss"))
    )
    quantiles = sketches.approx_quantiles(
        losses, ["disaster_number", "measure"], "loss", LOSS_QUANTILES, RANK_ERROR
    )
    return quantiles.select(
        "disaster_number",
        "measure",
        "probability",
        col("n").alias("loss_rows"),
        "estimate",
    )


def approx_distinct_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct household and census block counts per disaster, per state and overall."""
    return sketches.approx_distinct_rollup(
        read_table(spark, data_dir, "registrations").withColumnRenamed(STATE, "state"),
        levels={"state": "state", "disaster": "disaster_number"},
        distinct={"approx_households": "id", "approx_blocks": "census_block_id"},
    )


def approx_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which cities, ZIP codes and census blocks account for at least 0.5% of applications."""
    location_columns = ["damaged_city", "damaged_zip_code", "census_block_id"]
    raw = read_table(spark, data_dir, "registrations")
    return sketches.approx_frequent_values(
        raw, location_columns, share=0.005, error=0.001
    )
