"""Reports on the relationship between household income and the need for repairs. Imputed incomes are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stormledger.functions.numeric import is_binary
from stormledger.operators.histogram import density_histogram
from stormledger.operators.joins import JoinSide, aggregate_join, join_on_key
from stormledger.operators.medians import medians_from_counts
from stormledger.plans.tables import (
    INCOME,
    INCOME_IMPUTED,
    LABEL,
    read_table,
    read_tables,
)

# Exclusive upper bound (in dollars) and bin count for income charts.
INCOME_CEILING = 200_000
INCOME_BINS = 60


def has_reported_income() -> Column:
    """Return a predicate matching non-imputed incomes strictly between zero and `INCOME_CEILING`."""
    return (
        (col(INCOME) > 0) & (col(INCOME) < INCOME_CEILING) & (col(INCOME_IMPUTED) == 0)
    )


def reported_incomes(registrants: DataFrame) -> DataFrame:
    """Return the `id` and income of households that satisfy `has_reported_income`."""
    return registrants.filter(has_reported_income()).select("id", INCOME)


def income_counts(registrants: DataFrame, damage_assessment: DataFrame) -> DataFrame:
    """Count homes (`n`) by reported income and label (`repairs_required`)."""
    label_side = JoinSide(
        damage_assessment.withColumnRenamed(LABEL, "repairs_required"),
        by=["repairs_required"],
    )
    return aggregate_join(
        [JoinSide(reported_incomes(registrants), by=[INCOME]), label_side], "id"
    )


def income_medians(counts: DataFrame) -> DataFrame:
    """Compute the median income per label from the output of `income_counts`."""
    return medians_from_counts(counts, ["repairs_required"], INCOME).withColumnRenamed(
        "median", "median_income"
    )


def income_densities(counts: DataFrame) -> DataFrame:
    """Compute the income density histogram per label from the output of `income_counts`."""
    return density_histogram(counts, "repairs_required", INCOME, INCOME_BINS)


def observed_income_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each household's reported income to its repair label."""
    labels = read_table(spark, data_dir, "damage_assessment").select("id", LABEL)
    return join_on_key(
        [reported_incomes(read_table(spark, data_dir, "registrants")), labels], "id"
    )


def income_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of reported income for homes that do and don't need repairs."""
    return income_densities(_labelled_income_counts(spark, data_dir))


def income_median_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median reported income for homes that do and don't need repairs."""
    return income_medians(_labelled_income_counts(spark, data_dir))


def _labelled_income_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = income_counts(
        **read_tables(spark, data_dir, "registrants", "damage_assessment")
    )
    return counts.filter(is_binary("repairs_required"))
