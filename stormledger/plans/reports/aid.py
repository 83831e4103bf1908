"""Reports on aid totals by location and aid equity across income levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from stormledger.functions.numeric import flag, is_positive, ratio
from stormledger.operators.joins import JoinSide, aggregate_join, join_lookup
from stormledger.operators.rates import quantile_bands, with_subtotals
from stormledger.operators.sizing import materialize
from stormledger.plans.tables import (
    AID_AMOUNTS,
    INCOME,
    INCOME_IMPUTED,
    LABEL,
    OWNER,
    RENTER,
    STATE,
    read_table,
)


def aid_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up aided household counts and aid amounts by state and disaster, by state, and overall."""
    sums = {
        "aided": greatest(*(flag(is_positive(amount)) for amount in AID_AMOUNTS)),
        "sheltered": flag(col("tsa_checked_in") == 1),
        "rental_total": col("rental_assistance_amount"),
        "repair_total": col("repair_amount"),
        "replacement_total": col("replacement_amount"),
    }
    levels = {"state": "state", "disaster": "disaster_number"}
    locations = read_table(spark, data_dir, "locations").withColumnRenamed(
        STATE, "state"
    )
    outcomes = read_table(spark, data_dir, "assistance_outcomes")
    totals = aggregate_join(
        [JoinSide(locations, by=list(levels.values())), JoinSide(outcomes, sums=sums)],
        "id",
        "households",
    )
    return with_subtotals(
        totals, levels, [F.sum(name).alias(name) for name in ("households", *sums)]
    )


def aid_equity_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aid rates and amounts by tenure and reported income quintile for homes that need repairs."""
    households = read_table(spark, data_dir, "registrants").filter(
        col("own_rent").isin(OWNER, RENTER)
        & (col(INCOME_IMPUTED) == 0)
        & is_positive(INCOME)
    )
    homes_needing_repairs = read_table(spark, data_dir, "damage_assessment").filter(
        col(LABEL) == 1
    )
    aid = sum(map(col, AID_AMOUNTS))
    sides = [
        JoinSide(households, by=["own_rent", INCOME]),
        JoinSide(homes_needing_repairs, sums={"loss": col("rpfvl") + col("ppfvl")}),
        JoinSide(
            read_table(spark, data_dir, "assistance_outcomes"),
            sums={"aid": aid, "aided": flag(is_positive(aid))},
        ),
    ]
    totals_by_income = materialize(aggregate_join(sides, "id"))
    quintiles = quantile_bands(totals_by_income, INCOME, 5, "income_fifth")
    return (
        join_lookup(totals_by_income, quintiles, [INCOME])
        .groupBy("own_rent", "income_fifth")
        .agg(
            F.sum("n").alias("households"),
            ratio(F.sum("aided"), F.sum("n")).alias("aided_share"),
            ratio(F.sum("aid"), F.sum("n")).alias("mean_aid"),
            ratio(F.sum("loss"), F.sum("n")).alias("mean_loss"),
            ratio(F.sum("aid"), F.sum("loss")).alias("aid_per_loss"),
        )
    )
