"""Measure how representative the training data is of the full applicant population."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from stormledger.functions.numeric import flag, integer_divide, ratio
from stormledger.operators.clean import filter_eligible
from stormledger.operators.joins import join_lookup
from stormledger.operators.medians import medians_from_counts
from stormledger.operators.ordering import with_totals
from stormledger.operators.raking import rake
from stormledger.operators.rates import concentration
from stormledger.operators.reshape import segment_counts
from stormledger.operators.screening import distribution_drift
from stormledger.operators.sizing import materialize
from stormledger.plans.cleaning.rules import required_row_conditions
from stormledger.plans.tables import (
    HOUSEHOLD_COLUMNS,
    INCOME,
    LABEL,
    OWNER,
    STATE,
    read_table,
)

COVERAGE_DIMENSIONS = (
    STATE,
    "own_rent",
    "residence_type",
    "special_needs",
    "home_owners_insurance",
)
RAKING_PASSES = 20

# Income drift is measured in bands of this width. The top band is open-ended.
INCOME_BAND_DOLLARS = 10_000
MAX_INCOME_BAND = 20


def inspection_coverage_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of applicants in each segment that are inspected, labelled or missing an income.

    A `representation` below 1 means the segment is underrepresented in the training data relative to all applicants.
    """
    counts = segment_counts(
        read_table(spark, data_dir, "registrations"),
        {column: col(column) for column in COVERAGE_DIMENSIONS},
        {
            "applications": lit(True),
            "inspected": col("inspected") == 1,
            "labelled": _is_labelled(),
            "income_missing": isnull(INCOME),
        },
    )
    return with_totals(
        counts, ["dimension"], {"all_labelled": "labelled", "everyone": "applications"}
    ).select(
        "dimension",
        "segment",
        "applications",
        *(
            ratio(metric, "applications").alias(f"{metric}_share")
            for metric in ("inspected", "labelled", "income_missing")
        ),
        ratio(
            ratio("labelled", "applications"), ratio("all_labelled", "everyone")
        ).alias("representation"),
    )


def inspection_bias_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that match labelled homes to all applicants by state, tenure and insurance."""
    dimensions = {
        "state": col(STATE),
        "is_owner": flag(col("own_rent") == OWNER),
        "is_insured": flag(col("home_owners_insurance") == 1),
    }
    cell_counts = (
        read_table(spark, data_dir, "registrations")
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("applications"),
            count_if(_is_labelled()).alias("labelled_rows"),
            count_if(_is_labelled() & (col(LABEL) == 1)).alias("repairs"),
        )
    )
    return rake(
        cell_counts, list(dimensions), "applications", "labelled_rows", RAKING_PASSES
    ).select(
        *dimensions,
        "labelled_rows",
        "weight",
        (col("weight") * col("repairs")).alias("weighted_repairs"),
    )


def geographic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states and ZIP codes by application count, with cumulative shares to show concentration."""
    return concentration(
        read_table(spark, data_dir, "registrations"),
        {"state": STATE, "zip": "damaged_zip_code"},
    )


def income_imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of the state and overall medians against reported incomes, per state."""
    income, n = col(INCOME), col("n")
    counts = materialize(
        read_table(spark, data_dir, "registrations")
        .groupBy(col(STATE).alias("state"), INCOME)
        .agg(count("*").alias("n"))
    )
    reported = counts.filter(income > 0)
    by_state = medians_from_counts(reported, ["state"], INCOME).select(
        "state", col("median").alias("state_median")
    )
    overall = medians_from_counts(
        reported.groupBy(INCOME).agg(F.sum(n).alias("n")), [], INCOME
    )
    overall_median = lit(overall.first()["median"]).cast("double")

    reported_rows = F.sum(when(income > 0, n).otherwise(0))

    def mean_absolute_error(median: Column) -> Column:
        return ratio(F.sum(when(income > 0, F.abs(income - median) * n)), reported_rows)

    return (
        join_lookup(counts.filter(isnotnull("state")), by_state, ["state"])
        .groupBy("state")
        .agg(
            reported_rows.alias("reported_rows"),
            F.sum(when(income.isNull(), n).otherwise(0)).alias("missing_rows"),
            F.max("state_median").alias("state_median"),
            overall_median.alias("overall_median"),
            mean_absolute_error(col("state_median")).alias("state_error"),
            mean_absolute_error(overall_median).alias("overall_error"),
        )
    )


def intake_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the training data and new applicants for each registration field."""
    income = col(INCOME)
    income_cap = MAX_INCOME_BAND * INCOME_BAND_DOLLARS
    band = integer_divide(
        when(income < 0, 0).when(income > income_cap, income_cap).otherwise(income),
        INCOME_BAND_DOLLARS,
    )
    buckets = {column: col(column) for column in (STATE, *HOUSEHOLD_COLUMNS)} | {
        INCOME: band
    }
    training = filter_eligible(
        read_table(spark, data_dir, "registrations"), required_row_conditions()
    )
    intake_events = (
        read_table(spark, data_dir, "intake_events")
        .select("event_id", *buckets)
        .distinct()
    )
    return distribution_drift(training, intake_events, buckets)


def _is_labelled() -> Column:
    return (col("inspected") == 1) & isnotnull(LABEL)
