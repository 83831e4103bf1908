import math
import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, xxhash64

from stormledger.operators import sampling
from stormledger.operators.ordering import with_row_keys
from stormledger.plans.features import samples
from stormledger.plans.features.matrix import (
    MATRIX_TABLE,
    feature_matrix,
    read_exported_matrix,
    sampled_feature_matrix,
)
from tests.compare import assert_rows, physical_plan, to_sorted_rows
from tests.conftest import LARGE_SCALE_CONF, configured
from tests.invented import COMPLETE_ROWS, FEATURE_ROWS, LOSS_ROWS, registrations

BY_ID = {row["row_id"]: row for row in FEATURE_ROWS}


def assert_representative_sample(sample, population):
    """Assert that the sample contains distinct, unmodified population rows with a similar distribution."""
    ids = {row.row_id for row in sample}
    assert len(ids) == len(sample) and ids <= {row["row_id"] for row in population}
    assert all(
        BY_ID[row.row_id].get(name, value) == value
        for row in sample
        for name, value in row.asDict().items()
    )
    median_id = statistics.median(row["row_id"] for row in population)
    for predicate in (
        lambda row: row["state"] == "AA",
        lambda row: row["row_id"] < median_id,
    ):
        proportion_diff = statistics.mean(
            predicate(BY_ID[row_id]) for row_id in ids
        ) - statistics.mean(map(predicate, population))
        assert abs(proportion_diff) <= 2 / math.sqrt(len(sample))


@pytest.mark.parametrize("size", [0, 1, 12_345, 60_000, 70_000])
def test_sample_exact_selects_rows_with_lowest_hashes(spark, size):
    df = spark.range(60_000)
    expected_df = df.orderBy(xxhash64(lit("sample"), lit(5), "id")).limit(size)
    assert_rows(
        sampling.sample_exact(df, "id", size, seed=5), to_sorted_rows(expected_df)
    )


def test_large_split_is_exact_without_shuffle(spark):
    split_df = sampling.split_train_test(
        spark.range(20_000_001), "id", Fraction(1, 5), seed=1
    )
    assert "Exchange" not in physical_plan(split_df)
    assert split_df.filter("subset = 'test'").count() == 4_000_001


def test_apportion_uses_largest_remainder_method():
    assert sampling.apportion(99_391, {0: 305_540, 1: 191_415}) == {
        0: 61_108,
        1: 38_283,
    }
    assert sampling.apportion(2, {"a": 1, "b": 4, "c": 2}) == {"a": 0, "b": 1, "c": 1}
    assert sampling.apportion(1, {1: 2, 0: 2}) == {0: 1, 1: 0}


def test_negative_sample_size_is_rejected(spark):
    with pytest.raises(ValueError, match="between none and all"):
        sampling.sample_exact(spark.range(5), "id", -1, seed=1)


def test_many_strata_and_few_strata_code_paths_match(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id", "nullif(id * id % 251, 0) AS area")

    def collect_sample_and_split():
        sample_df = sampling.sample_stratified(df, "id", "area", Fraction(1, 3), seed=1)
        return to_sorted_rows(sample_df), to_sorted_rows(
            sampling.split_train_test(df, "id", Fraction(1, 30), seed=1, stratum="area")
        )

    many_strata_result = collect_sample_and_split()
    monkeypatch.setattr(sampling, "FEW_STRATA", 200)
    assert many_strata_result == collect_sample_and_split()


def test_split_of_empty_table_is_empty(spark):
    assert sampling.split_train_test(
        spark.range(0), "id", Fraction(1, 5), seed=1
    ).isEmpty()


def test_split_by_group_keeps_each_group_in_one_subset(spark):
    df = spark.range(1000).select((col("id") % 101).alias("household"))
    subsets = (
        sampling.split_by_group(df, "household", Fraction(1, 5), seed=1)
        .distinct()
        .collect()
    )
    assert Counter(row.subset for row in subsets) == {"test": 21, "train": 80}


def test_sample_exact(spark, features_dir):
    sample = samples.sample_exact(spark, features_dir).collect()
    assert Counter(row.sample_size for row in sample) == {
        500_000: len(FEATURE_ROWS),
        2000: 2000,
    }
    assert_representative_sample(
        [row for row in sample if row.sample_size == 2000], FEATURE_ROWS
    )


def test_sample_capped_losses(spark, features_dir):
    sample = samples.sample_capped_losses(spark, features_dir).collect()
    assert Counter(row.row_cap for row in sample) == {
        100_000: len(LOSS_ROWS),
        1000: 1000,
    }
    assert all(row.rpfvl_log == pytest.approx(math.log1p(row.rpfvl)) for row in sample)
    assert_representative_sample(
        [row for row in sample if row.row_cap == 1000], LOSS_ROWS
    )


def test_sample_stratified(spark, features_dir):
    labelled_rows = [row for row in FEATURE_ROWS if row["target"] is not None]
    sample = samples.sample_stratified(spark, features_dir).collect()
    assert_representative_sample(sample, labelled_rows)
    for target, size in Counter(row["target"] for row in labelled_rows).items():
        weights = [row.weight for row in sample if row.target == target]
        assert len(weights) == math.ceil(Fraction(22, 100) * size)
        assert sum(weights) == pytest.approx(size)


def test_split_stratified(spark, features_dir):
    split = samples.split_stratified(spark, features_dir).collect()
    test_rows = [row for row in split if row.subset == "test"]
    assert len(split) == len(COMPLETE_ROWS) and len(test_rows) == math.ceil(
        len(COMPLETE_ROWS) / 5
    )
    assert_representative_sample(test_rows, COMPLETE_ROWS)
    expected_positives = len(test_rows) * statistics.mean(
        row["target"] for row in COMPLETE_ROWS
    )
    assert sum(row.target for row in test_rows) == round(expected_positives)


def test_split_random_losses(spark, features_dir):
    split = samples.split_random_losses(spark, features_dir).collect()
    test_rows = [row for row in split if row.subset == "test"]
    assert len(split) == len(LOSS_ROWS) and len(test_rows) == math.ceil(
        len(LOSS_ROWS) / 5
    )
    assert_representative_sample(test_rows, LOSS_ROWS)


@pytest.mark.parametrize(
    "job", [samples.sample_exact, samples.sample_stratified, samples.split_stratified]
)
def test_sampling_is_independent_of_row_order(spark, features_dir, folder_of, job):
    shuffled_dir = folder_of(
        ml_features=random.Random(1).sample(FEATURE_ROWS, len(FEATURE_ROWS))
    )
    assert_rows(job(spark, shuffled_dir), to_sorted_rows(job(spark, features_dir)))


def test_feature_matrix_is_sampled_before_filtering_invalid_households(
    spark, folder_of
):
    households = registrations(1000)
    input_dir = folder_of(
        registrants=households,
        damage_assessment=households,
        locations=[*households, households[0], {"id": None}],
    )
    all_rows = to_sorted_rows(feature_matrix(spark, input_dir))
    sample = to_sorted_rows(sampled_feature_matrix(spark, input_dir, 400))
    assert Counter(sample) <= Counter(all_rows)
    assert len(sample) / 400 == pytest.approx(len(all_rows) / len(households), abs=0.08)
    assert_rows(sampled_feature_matrix(spark, input_dir), all_rows)


def test_matrix_sample_and_train_test_split_are_independent_of_partitioning(
    spark, folder_of, warehouse
):
    households = registrations(600)
    input_dir = folder_of(
        registrants=households,
        damage_assessment=households,
        locations=[*households, *households[:50]],
    )
    results = []
    for partition_count in ("5", "8"):
        with configured(
            spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": partition_count}
        ):
            sample_df = sampled_feature_matrix(spark, input_dir, 400)
            warehouse.export_csv(MATRIX_TABLE, sample_df)
            results.append(
                (
                    to_sorted_rows(sample_df),
                    to_sorted_rows(
                        samples.split_by_label(read_exported_matrix(warehouse)).rows
                    ),
                )
            )
    assert results[0] == results[1]


def test_duplicate_rows_get_unique_keys_across_partitions(spark):
    df = spark.range(45_000).selectExpr(
        "if(id < 2, 1, NULL) AS a", "if(id < 2, NULL, 1) AS b"
    )
    keyed_df = with_row_keys(df, "key").withColumn("task", spark_partition_id())
    key_count, partition_count = keyed_df.agg(
        count_distinct("key"), count_distinct("task")
    ).first()
    assert key_count == 45_000 and partition_count > 4
