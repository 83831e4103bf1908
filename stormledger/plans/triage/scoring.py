"""Predict repair need and loss from application data alone, days before inspection results are available."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expm1, greatest, lit

from stormledger.models.boosting import BoostedTrees
from stormledger.models.forest import Forest
from stormledger.operators.encoding import with_log_target
from stormledger.operators.ordering import latest_per_key, with_row_number
from stormledger.operators.sizing import repartition_evenly
from stormledger.plans.cleaning import rules
from stormledger.plans.features.applications import ApplicationEncoder
from stormledger.plans.features.matrix import REGISTRATION_INPUTS
from stormledger.plans.ingest.updates import get_latest_events
from stormledger.plans.tables import (
    HOUSEHOLD_COLUMNS,
    INCOME,
    INCOME_IMPUTED,
    LABEL,
    STATE,
    read_table,
)
from stormledger.plans.training.stage import TrainingSettings
from stormledger.session import run_concurrently
from stormledger.sources.files import Folder
from stormledger.sources.warehouse import Warehouse

SCORER_PATH = "models/application_scorer"


@dataclass(frozen=True)
class ApplicationScorer:
    """Encoder and models for scoring an application from its state and self-reported household fields."""

    encoder: ApplicationEncoder
    need: Forest
    loss: BoostedTrees | None

    @classmethod
    def load(cls, warehouse: Warehouse, name: str = SCORER_PATH) -> ApplicationScorer:
        """Load the latest scorer published under `name`, defaulting to the one from `train_scorer`."""
        spark = warehouse.spark
        path = warehouse.path(name)
        has_loss_model = Folder(spark, f"{path}/loss").exists()
        loaders = [
            lambda: ApplicationEncoder.load(spark, f"{path}/encoder"),
            lambda: Forest.load(f"{path}/need", REGISTRATION_INPUTS),
            lambda: (
                BoostedTrees.load(f"{path}/loss", REGISTRATION_INPUTS)
                if has_loss_model
                else None
            ),
        ]
        return cls(*run_concurrently(spark, loaders))

    def save(self, path: str) -> None:
        """Save the encoder and models to a new directory."""
        components = {"encoder": self.encoder, "need": self.need, "loss": self.loss}
        spark = self.encoder.codes.table.sparkSession
        run_concurrently(
            spark,
            [
                partial(component.save, f"{path}/{name}")
                for name, component in components.items()
                if component is not None
            ],
        )

    def score(self, applications_df: DataFrame) -> DataFrame:
        """Add `repair_probability`, `predicted_repairs` and, if there is a loss model, `predicted_loss` in dollars.

        Rows with missing values or unseen states are also scored. Supports batch and streaming DataFrames.
        """
        scored_df = self.need.score(
            self.encoder.encode(applications_df),
            "repair_probability",
            "predicted_repairs",
        )
        if self.loss is not None:
            loss_usd = greatest(expm1("predicted_loss"), lit(0.0))
            scored_df = self.loss.predict(scored_df, "predicted_loss").withColumn(
                "predicted_loss", loss_usd
            )
        return scored_df.withColumnRenamed(STATE, "state")


def train_scorer(
    raw_df: DataFrame,
    warehouse: Warehouse,
    settings: TrainingSettings = TrainingSettings(),
    with_loss: bool = True,
) -> None:
    """Fit a scorer on the inspected registrations and publish all its components as one version."""
    encoder = ApplicationEncoder.fit(raw_df)
    inspected_df = encoder.encode(rules.drop_unusable_data(raw_df))

    def fit_loss_model() -> BoostedTrees | None:
        losses_df = with_log_target(inspected_df, "rpfvl")
        return (
            BoostedTrees.fit(
                losses_df, REGISTRATION_INPUTS, "rpfvl_log", settings.boosting
            )
            if with_loss
            else None
        )

    fit_repair_model = partial(
        Forest.fit, inspected_df, REGISTRATION_INPUTS, LABEL, settings.forest
    )
    warehouse.publish(
        SCORER_PATH,
        ApplicationScorer(
            encoder,
            *run_concurrently(warehouse.spark, [fit_repair_model, fit_loss_model]),
        ).save,
    )


def score_intake(events_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score each household's latest application with the published scorer, and store the scores."""
    applications_df = events_df.select(
        "id", "submitted_at", "event_id", STATE, *HOUSEHOLD_COLUMNS
    )
    scored_df = ApplicationScorer.load(warehouse).score(
        get_latest_events(applications_df, "submitted_at")
    )
    output_df = scored_df.select(
        *("id", "event_id", "state", INCOME, INCOME_IMPUTED),
        *("repair_probability", "predicted_repairs", "predicted_loss"),
    )
    return warehouse.replace("application_scores", output_df)


def queue_uninspected(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score uninspected households and write each state's queue, ranked by descending repair probability, then loss."""
    pending_df = (
        raw_df.filter(col("inspected") == 0)
        .dropna(subset=["id", STATE])
        .select("id", STATE, *HOUSEHOLD_COLUMNS)
    )
    score_cols = ["repair_probability", "predicted_loss"]
    scored_df = (
        ApplicationScorer.load(warehouse)
        .score(repartition_evenly(pending_df))
        .select("state", "id", *score_cols)
    )
    deduplicated_df = latest_per_key(scored_df, ["state", "id"], score_cols)
    queue_df = with_row_number(
        deduplicated_df, ["state"], [*map(desc, score_cols), "id"], "priority"
    )
    return warehouse.replace(
        "inspection_queue", queue_df.select("state", "id", "priority", *score_cols)
    )


def score_new_registrations(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train and save the scorer, then load it and predict repair need and loss for every household in the intake feed."""
    warehouse = Warehouse.scratch(spark)
    train_scorer(read_table(spark, data_dir, "registrations"), warehouse, settings)
    return score_intake(read_table(spark, data_dir, "intake_events"), warehouse)


def triage_uninspected_households(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Build inspection queues from the raw table by training on inspected households and ranking uninspected ones."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_table(spark, data_dir, "registrations")
    train_scorer(raw_df, warehouse, settings)
    return queue_uninspected(raw_df, warehouse)
