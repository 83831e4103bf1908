"""Retrain the repair scorer on new inspections, and promote the candidate only if it outperforms the current model."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from stormledger.functions.numeric import is_binary, ratio
from stormledger.models.forest import Forest
from stormledger.operators.classification import confusion_counts, roc_area
from stormledger.operators.joins import join_lookup
from stormledger.operators.ordering import with_row_number
from stormledger.operators.reshape import create_literal_df
from stormledger.operators.sizing import materialize, measure
from stormledger.plans.cleaning import rules
from stormledger.plans.features.applications import ApplicationEncoder
from stormledger.plans.features.matrix import REGISTRATION_INPUTS
from stormledger.plans.features.samples import TEST_SHARE
from stormledger.plans.ingest.updates import get_latest_events
from stormledger.plans.tables import HOUSEHOLD_COLUMNS, LABEL, STATE, read_tables
from stormledger.plans.training.stage import TrainingSettings
from stormledger.plans.triage.scoring import ApplicationScorer
from stormledger.session import run_concurrently
from stormledger.sources.warehouse import Warehouse

SERVING_SCORER_PATH = "models/serving_repair_scorer"

_EXAMPLE_COLUMNS = ("id", STATE, *HOUSEHOLD_COLUMNS, LABEL)
_COMPARISON_SCHEMA = (
    "model_name string, train_rows bigint, test_rows bigint, test_repairs bigint, "
    "accuracy double, f1 double, roc_area double, is_serving boolean"
)


def comparison_scorer_path(model_name: str) -> str:
    """Return the warehouse path of the 'current' or 'candidate' scorer from the latest comparison."""
    return f"models/{model_name}_scorer"


def promote_better_scorer(
    registrations: DataFrame,
    intake_events: DataFrame,
    inspection_events: DataFrame,
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Compare a scorer trained on registrations with one also trained on the event feeds, and serve the better one.

    Both are evaluated on the most recently inspected 20% of feed households, which are excluded from training.
    The candidate is promoted only if its F1 is strictly higher. The selected scorer is published to
    `SERVING_SCORER_PATH`. Returns the stored comparison report.
    """
    recent_df, holdout_df = _split_by_inspection_time(intake_events, inspection_events)
    historical_df = (
        rules.drop_unusable_data(registrations)
        .filter(is_binary(LABEL))
        .select(*_EXAMPLE_COLUMNS)
    )
    historical_df = join_lookup(
        historical_df, holdout_df.select("id"), ["id"], "left_anti"
    )
    training_sets = {
        "current": historical_df,
        "candidate": join_lookup(
            historical_df, recent_df.select("id"), ["id"], "left_anti"
        ).union(recent_df),
    }

    def train_and_evaluate(model_name: str) -> tuple:
        train_set = measure(training_sets[model_name])
        encoder = ApplicationEncoder.fit(train_set.table)
        model = Forest.fit(
            encoder.encode(train_set.table), REGISTRATION_INPUTS, LABEL, settings.forest
        )
        warehouse.publish(
            comparison_scorer_path(model_name),
            ApplicationScorer(encoder, model, None).save,
        )
        return (
            model_name,
            train_set.rows,
            *_evaluate_holdout(
                ApplicationScorer.load(warehouse, comparison_scorer_path(model_name)),
                holdout_df,
            ),
        )

    current_metrics, candidate_metrics = run_concurrently(
        warehouse.spark, [partial(train_and_evaluate, name) for name in training_sets]
    )
    f1_current = current_metrics[-2]
    f1_candidate = candidate_metrics[-2]
    should_promote = (
        None not in (f1_current, f1_candidate) and f1_candidate > f1_current
    )
    best_scorer = ApplicationScorer.load(
        warehouse, comparison_scorer_path("candidate" if should_promote else "current")
    )
    warehouse.publish(SERVING_SCORER_PATH, best_scorer.save)
    rows = [
        (*current_metrics, not should_promote),
        (*candidate_metrics, should_promote),
    ]
    return warehouse.report(
        "scorer_comparison",
        create_literal_df(warehouse.spark, rows, _COMPARISON_SCHEMA).coalesce(1),
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Retrain the repair scorer with the event feeds, and serve whichever version does better on the latest inspections."""
    tables = read_tables(
        spark, data_dir, "registrations", "intake_events", "inspection_events"
    )
    return promote_better_scorer(
        **tables, warehouse=Warehouse.scratch(spark), settings=settings
    )


def _split_by_inspection_time(
    applications_df: DataFrame, inspections_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join each household's latest application and label, and split by inspection time into training and holdout sets."""
    latest_applications_df = get_latest_events(
        applications_df.select(
            "id", "submitted_at", "event_id", STATE, *HOUSEHOLD_COLUMNS
        ),
        "submitted_at",
    )
    latest_labels_df = get_latest_events(
        inspections_df.select("id", "inspected_at", "event_id", LABEL), "inspected_at"
    )
    households = measure(
        latest_applications_df.drop("event_id").join(
            latest_labels_df.filter(is_binary(LABEL)), "id"
        )
    )
    ranked_df = materialize(
        with_row_number(
            households, [], [desc("inspected_at"), desc("event_id")], "recency"
        )
    )
    is_holdout = col("recency") <= math.ceil(TEST_SHARE * households.rows)
    return ranked_df.filter(~is_holdout).select(*_EXAMPLE_COLUMNS), ranked_df.filter(
        is_holdout
    ).select(*_EXAMPLE_COLUMNS)


def _evaluate_holdout(scorer: ApplicationScorer, holdout_df: DataFrame) -> tuple:
    """Return the row count, positive label count, accuracy, F1 and ROC AUC. Undefined metrics are None."""
    scored_df = materialize(
        scorer.score(holdout_df).select(
            LABEL, "predicted_repairs", "repair_probability"
        )
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    counts_df = confusion_counts(scored_df, LABEL, "predicted_repairs")
    metrics_df = counts_df.select(
        "n", tp + fn, ratio(tp + tn, "n"), ratio(2 * tp, 2 * tp + fp + fn)
    )
    return (
        *metrics_df.first(),
        *roc_area(scored_df, LABEL, "repair_probability").first(),
    )
