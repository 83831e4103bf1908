import math
import random
from fractions import Fraction

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql.functions import log1p

from stormledger.operators import classification, regression
from stormledger.operators.encoding import class_balance
from stormledger.operators.revisions import get_first_and_last_versions, flag_agreement
from stormledger.operators.waiting import survival_curve
from tests.compare import assert_rows, pairwise_roc_auc
from tests.invented import moment

LABELS = [0, 0, 0, 0, 1, 1]


def test_class_report_matches_known_values(table):
    predictions_df = table(
        "actual long, guess long",
        *zip(LABELS, [0, 0, 0, 1, 1, 0]),
        (None, 1),
        (2, 1),
        (1, None)
    )
    assert_rows(
        classification.class_report(predictions_df, "actual", "guess", ("no", "yes")),
        [
            ("no", 0.75, 0.75, 0.75, 4),
            ("yes", 0.5, 0.5, 0.5, 2),
            ("accuracy", None, None, 2 / 3, 6),
            ("macro avg", 0.625, 0.625, 0.625, 6),
            ("weighted avg", 2 / 3, 2 / 3, 2 / 3, 6),
        ],
    )


def test_never_predicted_class_scores_zero(table):
    predictions_df = table("actual long, guess long", *((label, 0) for label in LABELS))
    assert_rows(
        classification.prediction_metrics(predictions_df, "actual", "guess"),
        [(6, 2, 2 / 3, 0.0, 0.0, 0.0, 2 / 3)],
    )
    assert_rows(
        classification.confusion_matrix(predictions_df, "actual", "guess"),
        [(0, 0, 4, 1.0), (0, 1, 0, 0.0), (1, 0, 2, 1.0), (1, 1, 0, 0.0)],
    )


def test_class_weights_match_known_values(table):
    balance_df = class_balance(table("label long", *zip([*LABELS, None])), "label")
    assert_rows(
        balance_df, [(0, 4, 66.7, 0.75, True, 2 / 3), (1, 2, 33.3, 1.5, False, 2 / 3)]
    )


def test_score_metrics_match_mllib_f1_and_pairwise_auc(table, any_size):
    rng = random.Random(4)
    scores = [round(rng.random(), 1) for _ in range(400)]
    labels = [int(rng.random() < score) for score in scores]
    rows = [
        (float(label), float(score > 0.5), score)
        for label, score in zip(labels, scores)
    ]
    predictions_df = table("label double, prediction double, score double", *rows)
    metrics = classification.score_metrics(
        predictions_df, "label", "prediction", "score"
    ).first()
    f1 = MulticlassClassificationEvaluator(
        metricName="fMeasureByLabel", metricLabel=1
    ).evaluate(predictions_df)
    assert (metrics.f1, metrics.roc_area) == pytest.approx(
        (f1, pairwise_roc_auc(labels, scores))
    )


def test_amount_metrics_match_known_values_and_mllib(table):
    valid_rows = [
        (math.expm1(actual), estimate)
        for actual, estimate in ((1, 1.0), (2, 2.0), (3, 4.0))
    ]
    invalid_rows = [(0.0, 1.0), (None, 1.0), (math.nan, 1.0), (5.0, math.inf)]
    metrics_df = regression.amount_metrics(
        table("loss double, prediction double", *valid_rows, *invalid_rows),
        "loss",
        "prediction",
    )
    dollar_rmse = (math.exp(4) - math.exp(3)) / math.sqrt(3)
    assert_rows(
        metrics_df,
        [(3, math.sqrt(1 / 3), 0.5, dollar_rmse, math.expm1(2), math.expm1(2))],
    )
    log_scale_df = table("loss double, prediction double", *valid_rows).withColumn(
        "label", log1p("loss")
    )
    assert RegressionEvaluator(metricName="r2").evaluate(log_scale_df) == pytest.approx(
        0.5
    )


def test_error_margins_reach_target_coverage_on_unseen_losses(table):
    rng = random.Random(8)
    calibration_errors, test_errors = (
        [rng.gauss(0, 0.7) for _ in range(3000)] for _ in range(2)
    )
    rows = [
        *(("many", math.expm1(7 + error), 7.0) for error in calibration_errors),
        *[("few", 10.0, 2.0)] * 8,
    ]
    predictions_df = table("area string, loss double, estimate double", *rows)
    ((area, margin),) = regression.error_margins(
        predictions_df, "loss", "estimate", ["area"], Fraction(9, 10)
    ).collect()
    assert area == "many"
    assert sum(abs(error) <= margin for error in test_errors) / len(
        test_errors
    ) == pytest.approx(0.9, abs=0.02)


def test_cohens_kappa_matches_known_value(table):
    flag_pairs = (
        [(1, 1)] * 20 + [(1, 0)] * 5 + [(0, 1)] * 10 + [(0, 0)] * 15 + [(1, None)]
    )
    inspections = [
        (str(household_id), version, flag)
        for household_id, pair in enumerate(flag_pairs)
        for version, flag in enumerate(pair)
    ]
    events_df = table(
        "id string, at long, found long", *inspections, *[("delivered twice", 0, 1)] * 2
    )
    agreement_df = flag_agreement(
        get_first_and_last_versions(events_df, "id", ["at"], ["found"]), ["found"]
    )
    assert_rows(agreement_df, [("found", 50, 10, 5, 0.7, 0.4)])


def test_survival_curve_right_censors_open_cases(table):
    intervals = [(0, 1.5), (0, 4), (1.5, None), (0, None)]
    rows = [
        (1, moment(opened), closed and moment(closed)) for opened, closed in intervals
    ]
    curve_df = survival_curve(
        table("area long, opened_at timestamp, closed_at timestamp", *rows), "area"
    )
    assert_rows(curve_df, [(1, 1, 4, 1, 0.75), (1, 2, 3, 0, 0.75), (1, 4, 2, 1, 0.375)])
