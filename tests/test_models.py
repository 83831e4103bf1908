import math
import statistics
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import avg

from stormledger.models.boosting import BoostedTrees, BoostingSettings
from stormledger.models.forest import Forest
from stormledger.models.validation import cross_validate_depths, leave_one_group_out
from stormledger.operators.classification import prediction_metrics
from stormledger.operators.sampling import assign_folds
from stormledger.plans.features.matrix import (
    MODEL_INPUTS,
    REGISTRATION_INPUTS,
    prepare_training_rows,
)
from stormledger.plans.tables import AID_COLUMNS, DAMAGE_FEATURES, read_table
from stormledger.plans.training.rental import (
    RENTAL_INPUTS,
    rental_eligibility_classifier,
)
from stormledger.plans.training.stage import train_and_evaluate_models
from tests.compare import assert_rows, pairwise_roc_auc, to_sorted_rows
from tests.invented import COMPLETE_ROWS, SMALL_MODELS, registrations

REPAIR_RATE = statistics.mean(row["target"] for row in COMPLETE_ROWS)


def held_out(rows):
    return [row for row in rows if row.subset == "test"]


def accuracy(rows):
    return statistics.mean(row.target == row.predicted_repairs for row in rows)


def log_rmse(rows):
    return math.sqrt(
        statistics.mean((row.rpfvl_log - row.predicted_log) ** 2 for row in rows)
    )


def index_by_row_id(rows, column):
    return {row.row_id: row[column] for row in rows}


def test_model_inputs_exclude_labels_keys_and_leaky_features():
    assert len(MODEL_INPUTS) == 21 and not {"target", "rpfvl", "row_id", "id"} & set(
        MODEL_INPUTS
    )
    assert not set(DAMAGE_FEATURES) & set(REGISTRATION_INPUTS)
    assert not set(AID_COLUMNS) & set(RENTAL_INPUTS)


def test_held_out_group_is_excluded_from_training(table):
    conflicting_rows = [
        (area, x, x ^ (area == "b")) for area in "ab" for x in (0, 1)
    ] * 30
    df = table("area string, x long, label long", *conflicting_rows)
    metrics_df = leave_one_group_out(
        df, ["x"], "label", "area", Fraction(1, 2), SMALL_MODELS.forest
    )
    assert_rows(metrics_df.select("area", "accuracy"), [("a", 0.0), ("b", 0.0)])
    single_group_df = leave_one_group_out(
        df.filter("area = 'a'"),
        ["x"],
        "label",
        "area",
        Fraction(1, 2),
        SMALL_MODELS.forest,
    )
    assert_rows(
        single_group_df.select("area", "train_rows", "accuracy"), [("a", 0, None)]
    )


def test_cross_validation_matches_forests_fitted_per_depth_on_repartitioned_data(
    spark, features_dir
):
    df = prepare_training_rows(read_table(spark, features_dir, "ml_features"))
    settings = SMALL_MODELS.forest
    folds_df = assign_folds(df.repartition(5), "row_id", 2, settings.seed)

    def compute_f1(depth, fold):
        forest = Forest.fit(
            folds_df.filter(f"fold != {fold}"),
            MODEL_INPUTS,
            "target",
            replace(settings, depth=depth),
        )
        return (
            prediction_metrics(
                forest.score(folds_df.filter(f"fold = {fold}")), "target", "predicted"
            )
            .first()
            .f1
        )

    result_df = cross_validate_depths(
        df, "row_id", MODEL_INPUTS, "target", [2, 6], 2, settings
    )
    expected = [
        (depth, *sorted(compute_f1(depth, fold) for fold in (0, 1))) for depth in (2, 6)
    ]
    assert_rows(result_df.select("max_depth", "min_f1", "max_f1"), expected)


def test_each_additional_boosted_tree_reduces_error_by_learning_rate(table):
    df = table(
        "x long, y long, amount double",
        *((x, y, 10.0 * x + 2 * y) for x in (0, 1) for y in (0, 1)),
    )
    boosted_trees = BoostedTrees.fit(
        df, ["x", "y"], "amount", BoostingSettings(trees=3, depth=1, row_share=1.0)
    )
    assert boosted_trees.error_curve(df, "amount") == pytest.approx([1.0, 0.9, 0.81])


def test_minority_and_majority_classes_are_weighted_equally(spark):
    df = spark.range(2000).selectExpr(
        "id % 3 AS noise", "CAST(id % 20 = 0 AS BIGINT) AS label"
    )
    scored_df = Forest.fit(df, ["noise"], "label", SMALL_MODELS.forest).score(df)
    assert scored_df.agg(avg("probability")).first()[0] == pytest.approx(0.5, abs=0.05)


def test_reloaded_models_match_originals_with_null_and_non_finite_inputs(
    table, tmp_path
):
    edge_cases = [(None, 0), (math.nan, 0), (math.inf, 1), (-math.inf, 0)]
    df = table(
        "x double, label long",
        *((float(x), int(x > 9)) for x in range(20)),
        *edge_cases,
    )
    forest = Forest.fit(df, ["x"], "label", SMALL_MODELS.forest)
    boosted_trees = BoostedTrees.fit(
        df, ["x"], "label", replace(SMALL_MODELS.boosting, trees=2)
    )
    forest.save(str(tmp_path / "forest"))
    boosted_trees.save(str(tmp_path / "trees"))
    scored_df = Forest.load(str(tmp_path / "forest"), ["x"]).score(df)
    result_df = BoostedTrees.load(str(tmp_path / "trees"), ["x"]).predict(
        scored_df, "estimate"
    )
    assert_rows(
        result_df, to_sorted_rows(boosted_trees.predict(forest.score(df), "estimate"))
    )
    assert result_df.filter("predicted != label").isEmpty()


def test_fit_raises_without_labelled_rows(table):
    for model_cls in (Forest, BoostedTrees):
        with pytest.raises(ValueError, match="no rows"):
            model_cls.fit(table("x long, label long", (1, None)), ["x"], "label")


def test_rental_eligibility_classifier_splits_by_household(spark, folder_of):
    households = [
        household for household in registrations(900) if household["inspected"]
    ]
    valid_rows = [
        *households,
        *households[:200],
        {**households[0], "own_rent": None, "flood_damage": None},
    ]
    invalid_rows = [
        {**households[1], "id": None},
        {**households[1], "rental_assistance_eligible": None},
    ]
    scored = rental_eligibility_classifier(
        spark, folder_of(registrations=valid_rows + invalid_rows), SMALL_MODELS
    ).collect()
    assert Counter(row.id for row in scored) == Counter(row["id"] for row in valid_rows)
    assert len({(row.id, row.subset) for row in scored}) == len(households)
    test_rows = held_out(scored)
    assert len({row.id for row in test_rows}) == math.ceil(len(households) / 5)
    labels = [row.rental_assistance_eligible for row in test_rows]
    scores = [row.eligible_probability for row in test_rows]
    assert pairwise_roc_auc(labels, scores) > 0.85
