"""Tests for random forests on training sets too large for MLlib to cache. All data is synthetic."""

import math
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from stormledger.models import forest
from stormledger.models.forest import Forest, ForestSettings, TrainingSet
from stormledger.models.validation import Trial, cross_validate_depths, run_trials
from tests.compare import assert_rows, to_sorted_rows, stages_run

SMALL_FOREST = ForestSettings(trees=40, depth=3)


@pytest.fixture
def too_many_to_cache(monkeypatch):
    monkeypatch.setattr(forest, "_MOST_CACHED_ROWS", 0)


def test_large_training_set_is_not_rescanned_per_tree(spark):
    row_count = 1_100_000
    df = spark.range(row_count).selectExpr(
        "id AS row_id",
        "sqrt(id) AS x",
        f"CAST(id >= {row_count / 2} AS BIGINT) AS label",
    )
    with stages_run(spark) as stages:
        model = Forest.fit(df, ["x"], "label", replace(SMALL_FOREST, depth=2))
    assert max(stage.inputBytes() for stage in stages) < 100 * row_count
    assert (
        model.score(df.filter("row_id % 1000 = 500"))
        .filter("predicted != label")
        .isEmpty()
    )


def test_scores_with_null_and_non_finite_inputs_match_after_repartition_and_reload(
    table, tmp_path, too_many_to_cache
):
    edge_cases = [(None, 0), (math.nan, 0), (math.inf, 1), (-math.inf, 0), (3.0, None)]
    df = table(
        "x double, label long",
        *((float(x), int(x > 9)) for x in range(20)),
        *edge_cases,
    )
    scored_df = Forest.fit(df, ["x"], "label", SMALL_FOREST).score(df)
    Forest.fit(df.repartition(5), ["x"], "label", SMALL_FOREST).save(
        str(tmp_path / "forest")
    )
    assert_rows(
        Forest.load(str(tmp_path / "forest"), ["x"]).score(df),
        to_sorted_rows(scored_df),
    )
    assert scored_df.filter("predicted != label").isEmpty()


def test_duplicate_rows_are_counted_and_classes_are_weighted_equally(
    spark, too_many_to_cache
):
    df = spark.range(50_000).selectExpr(
        "0 AS x", "CASE id % 20 WHEN 0 THEN 1 WHEN 1 THEN 2 ELSE 0 END AS label"
    )
    scored_df = Forest.fit(df, ["x"], "label", SMALL_FOREST).score(df)
    assert scored_df.first().probability == pytest.approx(1 / 3, abs=0.005)


def test_additional_depths_add_no_training_scans(spark, tmp_path, too_many_to_cache):
    row_count, path = 20_000, str(tmp_path / "rows")
    spark.range(row_count).selectExpr(
        "id", "id % 4 AS x", "CAST(id % 4 > 1 AS BIGINT) AS label"
    ).write.parquet(path)

    def count_scans(depths):
        with stages_run(spark) as stages:
            result_df = cross_validate_depths(
                spark.read.parquet(path), "id", ["x"], "label", depths, 2, SMALL_FOREST
            )
            assert_rows(
                result_df.select("max_depth", "tested_rows", "min_f1"),
                [(depth, row_count, 1.0) for depth in depths],
            )
        return sum(stage.inputRecords() // row_count for stage in stages)

    scoring_scans_across_folds = 2
    assert count_scans([1, 2]) - count_scans([1]) == scoring_scans_across_folds


def test_trials_sharing_training_data_match_independently_fitted_forests(
    spark, too_many_to_cache
):
    df = spark.range(300).selectExpr(
        "id", "id % 7 AS a", "id % 11 AS b", "CAST(id % 7 > id % 11 AS BIGINT) AS label"
    )
    is_held_out = col("id") % 3 == 0
    shallow_settings = replace(SMALL_FOREST, depth=1)
    variants = [
        (["a", "b"], shallow_settings),
        (["a", "b"], replace(shallow_settings, depth=2, seed=7)),
        (["b"], shallow_settings),
    ]
    scored_df = run_trials(
        df,
        "label",
        [
            Trial({"trial": i}, is_held_out, *variant)
            for i, variant in enumerate(variants)
        ],
    )
    for i, (feature_cols, settings) in enumerate(variants):
        expected_df = Forest.fit(
            df.filter(~is_held_out), feature_cols, "label", settings
        ).score(df.filter(is_held_out))
        assert_rows(
            scored_df.filter(f"trial = {i}").select("probability"),
            to_sorted_rows(expected_df.select("probability")),
        )


def test_fit_rejects_training_set_with_mismatched_features(table):
    training_set = TrainingSet.of(
        table("a long, b long, label long", (1, 2, 1)), ["a", "b"], "label"
    )
    with pytest.raises(ValueError, match="other inputs"):
        Forest.fit(training_set, ["b", "a"], "label")


def test_training_does_not_require_library_on_executors(
    spark, monkeypatch, too_many_to_cache
):
    df = spark.range(100).selectExpr("id % 2 AS x", "id % 2 AS label")
    pickled_funcs = []
    original_map_in_arrow = type(df).mapInArrow

    def spy_map_in_arrow(input_df, func, schema):
        pickled_funcs.append(cloudpickle.dumps(func))
        return original_map_in_arrow(input_df, func, schema)

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    Forest.fit(df, ["x"], "label", replace(SMALL_FOREST, depth=1))
    for name in [name for name in sys.modules if name.startswith("stormledger")]:
        monkeypatch.setitem(sys.modules, name, None)
    assert pickled_funcs and all(
        callable(cloudpickle.loads(payload)) for payload in pickled_funcs
    )
