"""Reports on repair needs by location, tenure and damage type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
)

from stormledger.functions.numeric import flag, percent, integer_divide, ratio
from stormledger.operators.joins import JoinSide, aggregate_join
from stormledger.operators.ordering import with_row_number, sort_report
from stormledger.operators.rates import indicator_breakdown, indicator_comparison
from stormledger.plans.tables import (
    INCOME,
    LABEL,
    OWNER,
    RENTER,
    STATE,
    read_table,
    read_tables,
)

# Minimum sample size for reporting a state's repair rate, and the percentage above which it is flagged as high.
MIN_HOMES = 1000
HIGH_RATE_PCT = 40

# Maps each damage type shown in charts to its flag column.
DAMAGE_TYPES = {
    "Flood": "flood_damage",
    "Foundation": "foundation_damage",
    "Roof": "roof_damage",
    "Destroyed": "destroyed",
}

_BLOCKS_PER_TRACT = 10_000


def state_totals(
    damage_assessment: DataFrame, locations: DataFrame, min_homes: int = MIN_HOMES
) -> DataFrame:
    """Count `total` homes and `repairs_needed` for each `state` with at least `min_homes` homes."""
    location_side = JoinSide(locations.withColumnRenamed(STATE, "state"), by=["state"])
    label_side = JoinSide(damage_assessment, sums={"repairs_needed": col(LABEL)})
    return aggregate_join([location_side, label_side], "id", count_as="total").filter(
        col("total") >= min_homes
    )


def with_repair_rate(totals: DataFrame, min_homes: int = MIN_HOMES) -> DataFrame:
    """Add `repair_rate_pct` and an `is_high` flag for rates above `HIGH_RATE_PCT` with at least `min_homes` homes."""
    is_high = (col("repair_rate_pct") > HIGH_RATE_PCT) & (col("total") >= min_homes)
    rates = totals.withColumn("repair_rate_pct", percent("repairs_needed", "total"))
    return rates.withColumn("is_high", coalesce(is_high, lit(False)))


def build_state_report(totals: DataFrame, min_homes: int = MIN_HOMES) -> DataFrame:
    """Add repair rates to the output of `state_totals` and sort by descending rate."""
    sort_order = [desc_nulls_last("repair_rate_pct"), asc_nulls_last("state")]
    return sort_report(with_repair_rate(totals, min_homes), sort_order)


def tenure_totals(registrants: DataFrame, damage_assessment: DataFrame) -> DataFrame:
    """Compute `total` homes, `repairs_needed` and unrounded `avg_income` for owners and for renters."""
    household_side = JoinSide(
        registrants.filter(col("own_rent").isin(OWNER, RENTER)),
        by=["own_rent"],
        sums={"income": col(INCOME), "incomes": flag(isnotnull(INCOME))},
    )
    label_side = JoinSide(damage_assessment, sums={"repairs_needed": col(LABEL)})
    return aggregate_join([household_side, label_side], "id", count_as="total").select(
        "own_rent",
        "total",
        "repairs_needed",
        ratio("income", "incomes").alias("avg_income"),
    )


def build_tenure_report(totals: DataFrame) -> DataFrame:
    """Add repair rates to the output of `tenure_totals`, round incomes to whole dollars and sort by descending rate."""
    report = totals.coalesce(1).select(
        "own_rent",
        "total",
        "repairs_needed",
        percent("repairs_needed", "total").alias("repair_rate_pct"),
        F.round("avg_income").alias("avg_income"),
    )
    return report.orderBy(desc("repair_rate_pct"), "own_rent")


def build_damage_report(damage_assessment: DataFrame) -> DataFrame:
    """Compute the rate of each damage type, the mean water level and the mean building loss per label."""
    report = indicator_breakdown(
        damage_assessment.withColumnRenamed(LABEL, "repairs_required"),
        "repairs_required",
        indicators={
            f"pct_{damage_type.lower()}": column
            for damage_type, column in DAMAGE_TYPES.items()
        },
        means={"avg_water_level": "water_level", "avg_rpfvl": "rpfvl"},
    )
    return report.coalesce(1).orderBy(asc_nulls_last("repairs_required"))


def build_damage_chart_data(damage_assessment: DataFrame) -> DataFrame:
    """Compute the rate of each damage type for homes that do and don't need repairs."""
    comparison = indicator_comparison(damage_assessment, LABEL, DAMAGE_TYPES)
    return comparison.toDF("damage_type", "pct_no_repairs", "pct_repairs", "rate_ratio")


def repair_rate_by_state(
    spark: SparkSession, data_dir: str, min_homes: int = MIN_HOMES
) -> DataFrame:
    """Return the repair rate of inspected homes in each state with at least `min_homes` homes, flagging high rates."""
    totals = state_totals(
        **read_tables(spark, data_dir, "damage_assessment", "locations"),
        min_homes=min_homes,
    )
    return build_state_report(totals, min_homes)


def repair_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair rate and mean income for owners and for renters."""
    return build_tenure_report(
        tenure_totals(
            **read_tables(spark, data_dir, "registrants", "damage_assessment")
        )
    )


def damage_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare damage rates, water level and loss between homes that do and don't need repairs."""
    return build_damage_report(read_table(spark, data_dir, "damage_assessment"))


def damage_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of each damage type for homes that do and don't need repairs, with the rate ratio."""
    return build_damage_chart_data(read_table(spark, data_dir, "damage_assessment"))


def flood_depth_damage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repair rate and mean losses by residence type and measured water level."""
    household_side = JoinSide(
        read_table(spark, data_dir, "registrants"), by=["residence_type"]
    )
    damage_side = JoinSide(
        read_table(spark, data_dir, "damage_assessment").filter(
            col("water_level") >= 0
        ),
        by=["water_level"],
        sums={
            "repairs": flag(col(LABEL) == 1),
            "building": col("rpfvl"),
            "belongings": col("ppfvl"),
        },
    )
    return aggregate_join(
        [household_side, damage_side], "id", count_as="households"
    ).select(
        "residence_type",
        "water_level",
        "households",
        ratio("repairs", "households").alias("repair_rate"),
        ratio("building", "households").alias("mean_building_loss"),
        ratio("belongings", "households").alias("mean_belongings_loss"),
    )


def census_tract_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all census tracts in each disaster by number of homes needing repairs, to prioritize crews and supplies."""
    tracts = (
        read_table(spark, data_dir, "locations")
        .filter(isnotnull("disaster_number") & (col("census_block_id") > 0))
        .withColumn("tract_id", integer_divide("census_block_id", _BLOCKS_PER_TRACT))
    )
    sums = {
        "repairs_needed": flag(col(LABEL) == 1),
        "destroyed_homes": flag(col("destroyed") == 1),
        "total_loss": col("rpfvl"),
    }
    tract_keys = ["disaster_number", "census_year", "tract_id"]
    sides = [
        JoinSide(tracts, by=tract_keys),
        JoinSide(read_table(spark, data_dir, "damage_assessment"), sums=sums),
    ]
    totals = aggregate_join(sides, "id", count_as="households").select(
        *tract_keys,
        "households",
        "repairs_needed",
        "destroyed_homes",
        ratio("repairs_needed", "households").alias("repair_rate"),
        "total_loss",
    )
    sort_order = [desc("repairs_needed"), "tract_id", asc_nulls_last("census_year")]
    return with_row_number(totals, ["disaster_number"], sort_order, "tract_rank")
