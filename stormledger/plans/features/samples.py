"""Sampling to limit training cost, and train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from stormledger.operators import sampling
from stormledger.operators.clean import drop_incomplete
from stormledger.operators.encoding import with_log_target
from stormledger.operators.reshape import union_all
from stormledger.plans.features.matrix import SEED, TRAINING_SAMPLE_ROWS
from stormledger.plans.tables import read_table
from stormledger.session import run_concurrently

# Fraction of rows held out for testing, and the sampling fraction for stratified training samples.
TEST_SHARE = Fraction(1, 5)
STRATIFIED_SHARE = Fraction(22, 100)

# Sample sizes for all rows and for rows with a property loss: one large, and one small for quick experiments.
SAMPLE_SIZES = (TRAINING_SAMPLE_ROWS, 2_000)
LOSS_ROW_CAPS = (100_000, 1_000)


def split_by_label(df: DataFrame) -> sampling.Split:
    """Assign 20% of the rows to the 'test' subset, stratified by label."""
    return sampling.split_train_test_with_counts(
        df, "row_id", TEST_SHARE, SEED, stratum="target"
    )


def split_losses(df: DataFrame) -> sampling.Split:
    """Keep rows with a property loss, add the log target, and assign 20% to the 'test' subset."""
    return sampling.split_train_test_with_counts(
        with_log_target(df, "rpfvl"), "row_id", TEST_SHARE, SEED
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a uniform sample of the feature rows for each size in `SAMPLE_SIZES`."""
    features = read_table(spark, data_dir, "ml_features").select(
        "row_id", "target", "state", "rpfvl"
    )
    return _sample_per_size(features, "sample_size", SAMPLE_SIZES)


def sample_capped_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows with a property loss for each row cap, downsampling only if they exceed it."""
    losses = with_log_target(
        drop_incomplete(read_table(spark, data_dir, "ml_features")), "rpfvl"
    )
    return _sample_per_size(
        losses.select("row_id", "state", "rpfvl", "rpfvl_log"), "row_cap", LOSS_ROW_CAPS
    )


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 22% of each repair label class, with sampling weights that scale back to the full population."""
    features = read_table(spark, data_dir, "ml_features").select(
        "row_id", "target", "state", "rpfvl"
    )
    return sampling.sample_stratified(
        features.filter(isnotnull("target")), "row_id", "target", STRATIFIED_SHARE, SEED
    )


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's stratified train/test split of the complete rows."""
    features = drop_incomplete(read_table(spark, data_dir, "ml_features"))
    return split_by_label(features).rows.select("row_id", "target", "subset")


def split_random_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss regressor's random train/test split of the complete rows with a property loss."""
    features = drop_incomplete(read_table(spark, data_dir, "ml_features"))
    return split_losses(features).rows.select("row_id", "rpfvl", "rpfvl_log", "subset")


def _sample_per_size(df: DataFrame, size_col: str, sizes: Sequence[int]) -> DataFrame:
    def draw_sample(size: int) -> DataFrame:
        sample = sampling.sample_exact(df, "row_id", size, SEED, purpose=size_col)
        return sample.select(lit(size).cast("long").alias(size_col), "*")

    return union_all(
        run_concurrently(
            df.sparkSession, [partial(draw_sample, size) for size in sizes]
        )
    )
