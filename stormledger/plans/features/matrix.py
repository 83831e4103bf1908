"""Build the feature matrix from the entity tables and prepare it for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, log1p, when

from stormledger.operators import encoding
from stormledger.operators.clean import drop_incomplete, is_complete
from stormledger.operators.joins import join_on_key
from stormledger.operators.ordering import with_row_keys
from stormledger.operators.sampling import sample_exact
from stormledger.operators.screening import feature_target_stats
from stormledger.operators.sizing import materialize_parquet
from stormledger.plans.tables import (
    DAMAGE_FEATURES,
    FEATURE_COLUMNS,
    HOUSEHOLD_FEATURES,
    INCOME,
    LABEL,
    OWNER,
    RENTER,
    RESIDENCE_TYPES,
    STATE,
    read_in_parallel,
    read_table,
    read_tables,
    build_schema,
)
from stormledger.session import run_concurrently
from stormledger.sources.csv_export import read_csv
from stormledger.sources.warehouse import Warehouse

MATRIX_TABLE = "ml_features"

# Random seed for all samples and splits.
SEED = 42

# Number of households to sample for the matrix. Larger samples barely improve the models.
TRAINING_SAMPLE_ROWS = 500_000

# Both labels are excluded from the features: target (repairs needed) and rpfvl (real property loss).
NUMERIC_INPUTS = (
    *HOUSEHOLD_FEATURES,
    *(column for column in DAMAGE_FEATURES if column != "rpfvl"),
)
MODEL_INPUTS = (*NUMERIC_INPUTS, "state_encoded")
REGISTRATION_INPUTS = (*HOUSEHOLD_FEATURES, "state_encoded")

# Placeholder category for rows with a null or empty state.
MISSING_STATE = "nan"


def household_encodings() -> dict[str, Column]:
    """Return expressions that encode tenure as `is_owner` and one-hot encode the four common residence types."""
    residence_cols = encoding.encode_one_hot("residence_type", RESIDENCE_TYPES)
    return {
        "is_owner": encoding.encode_binary("own_rent", OWNER, RENTER),
        **residence_cols,
    }


def join_household_tables(
    registrants: DataFrame, damage_assessment: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join each household's registration, damage assessment and state on `id`."""
    return join_on_key(
        [
            damage_assessment.drop("inspected"),
            registrants,
            locations.select("id", STATE),
        ],
        "id",
    )


def build_matrix(households: DataFrame) -> DataFrame:
    """Build a feature row for each joined household with a non-null label, income and owner/renter status."""
    encoded = households.withColumns(
        {**household_encodings(), "target": col(LABEL), "state": col(STATE)}
    )
    is_usable = isnotnull("target") & isnotnull(INCOME) & isnotnull("is_owner")
    return encoded.filter(is_usable).select("id", *FEATURE_COLUMNS)


def write_matrix(matrix: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the matrix, report its class balance, and export it as CSV."""
    stored = warehouse.replace(MATRIX_TABLE, matrix)
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.report(
                "class_balance", encoding.class_balance(stored, "target")
            ),
            lambda: warehouse.export_csv(MATRIX_TABLE, stored),
        ],
    )
    return stored


def read_exported_matrix(warehouse: Warehouse) -> DataFrame:
    """Read the matrix exported by `write_matrix`, replacing the household id with a unique `row_id`."""
    exported = read_csv(
        warehouse.spark,
        warehouse.exported(MATRIX_TABLE),
        build_schema(("id", *FEATURE_COLUMNS)),
    )
    return materialize_parquet(with_row_keys(exported, "row_id").drop("id"))


def with_state_codes(features: DataFrame) -> DataFrame:
    """Add `state_encoded`, a label encoding fitted on all states in the table."""
    filled = features.withColumn(
        "category", when(col("state") != "", col("state")).otherwise(MISSING_STATE)
    )
    codes = encoding.fit_label_encoding(filled, "category")
    return encoding.apply_label_encoding(
        filled, "category", codes, "state_encoded"
    ).drop("category")


def prepare_training_rows(features: DataFrame) -> DataFrame:
    """Label-encode the state and drop incomplete rows. The encoding is fitted before any row is dropped."""
    return drop_incomplete(with_state_codes(features))


def report_incomplete_rows(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Report how many rows `prepare_training_rows` keeps and drops."""
    completeness = features.select(is_complete(features).alias("complete"))
    counts = completeness.agg(
        count_if("complete").alias("complete_rows"),
        count_if(~col("complete")).alias("dropped_rows"),
    )
    return warehouse.report("incomplete_rows", counts)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and export the training matrix from the archived tables, and return it."""
    tables = read_tables(
        spark, data_dir, "registrants", "damage_assessment", "locations"
    )
    return write_matrix(
        build_matrix(join_household_tables(**tables)), Warehouse.scratch(spark)
    )


def sampled_feature_matrix(
    spark: SparkSession, data_dir: str, sample_rows: int = TRAINING_SAMPLE_ROWS
) -> DataFrame:
    """Build the training matrix from a uniform sample of joined households, drawn before filtering unusable rows."""
    tables = read_tables(
        spark, data_dir, "registrants", "damage_assessment", "locations"
    )
    households = materialize_parquet(
        with_row_keys(join_household_tables(**tables), "row_id")
    )
    return build_matrix(sample_exact(households, "row_id", sample_rows, SEED))


def load_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features to CSV, read them back, and prepare them for training."""
    warehouse = Warehouse.scratch(spark)
    features = read_in_parallel(spark, data_dir, "ml_features")
    loaded = read_csv(
        spark, warehouse.export_csv(MATRIX_TABLE, features).path, features.schema
    )
    tasks = [
        lambda: prepare_training_rows(loaded).drop("state"),
        lambda: report_incomplete_rows(loaded, warehouse),
    ]
    return run_concurrently(spark, tasks)[0]


def assemble_weighted_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete row's features into an array and add its balanced class weight."""
    training_rows = prepare_training_rows(read_table(spark, data_dir, "ml_features"))
    return encoding.with_class_weights(training_rows, "target").select(
        "row_id",
        "target",
        "weight",
        encoding.assemble_features(MODEL_INPUTS).alias("inputs"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair label's class proportions, class weights and baseline accuracy."""
    return encoding.class_balance(read_table(spark, data_dir, "ml_features"), "target")


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's mean per class and its correlations with the repair label and log property loss."""
    target = col("target")
    return feature_target_stats(
        drop_incomplete(read_in_parallel(spark, data_dir, "ml_features")),
        NUMERIC_INPUTS,
        means={"mean_no_repairs": target == 0, "mean_repairs": target == 1},
        targets={
            "corr_target": target,
            "corr_log_loss": when(col("rpfvl") > 0, log1p("rpfvl")),
        },
    )
