"""Encode new applications as model features, using an encoder fitted on historical registrations."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators.clean import impute_by_group
from stormledger.operators.encoding import apply_label_encoding, fit_label_encoding
from stormledger.operators.sizing import SizedTable, measure
from stormledger.plans.cleaning.rules import compute_state_income_medians
from stormledger.plans.features.matrix import REGISTRATION_INPUTS, household_encodings
from stormledger.plans.tables import HOUSEHOLD_COLUMNS, INCOME, STATE, read_table
from stormledger.session import run_concurrently
from stormledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ApplicationEncoder:
    """Fitted income medians and state label encodings. Encoding never refits, so rows are encoded independently."""

    medians: SizedTable
    codes: SizedTable

    @classmethod
    def fit(cls, raw: DataFrame) -> ApplicationEncoder:
        """Fit the encoder on all registrations, inspected or not."""
        fit_tasks = [
            lambda: measure(
                compute_state_income_medians(raw).select(STATE, "median_income")
            ),
            lambda: fit_label_encoding(raw, STATE),
        ]
        return cls(*run_concurrently(raw.sparkSession, fit_tasks))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ApplicationEncoder:
        """Load an encoder written by `save`."""

        def read_lookup(name: str) -> SizedTable:
            return measure(spark.read.parquet(f"{path}/{name}"))

        return cls(
            *run_concurrently(
                spark, [partial(read_lookup, "medians"), partial(read_lookup, "codes")]
            )
        )

    def save(self, path: str) -> None:
        """Write the medians and label encodings to a new directory."""
        self.medians.table.write.parquet(f"{path}/medians")
        self.codes.table.write.parquet(f"{path}/codes")

    def encode(self, applications: DataFrame) -> DataFrame:
        """Impute income and add the other registration features. Also supports streaming DataFrames."""
        imputed = impute_by_group(
            applications, INCOME, STATE, self.medians, "median_income"
        )
        return apply_label_encoding(
            imputed, STATE, self.codes, "state_encoded"
        ).withColumns(household_encodings())


def prepare_intake_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the encoder, then compute model features for the deduplicated intake events."""
    fitted = ApplicationEncoder.fit(read_table(spark, data_dir, "registrations"))
    encoder = ApplicationEncoder.load(
        spark, Warehouse.scratch(spark).publish("models/encoder", fitted.save)
    )
    events = read_table(spark, data_dir, "intake_events").select(
        "event_id", "id", STATE, *HOUSEHOLD_COLUMNS
    )
    return encoder.encode(events.distinct()).select(
        "event_id", "id", *REGISTRATION_INPUTS
    )
