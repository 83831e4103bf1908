"""Classifier for the secondary label, rental assistance eligibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormledger.functions.numeric import is_binary
from stormledger.models.forest import Forest
from stormledger.operators.clean import fill_nulls_with_zero
from stormledger.operators.sampling import split_by_group
from stormledger.operators.sizing import materialize, repartition_evenly
from stormledger.plans.cleaning import rules
from stormledger.plans.features.applications import ApplicationEncoder
from stormledger.plans.features.matrix import REGISTRATION_INPUTS, SEED
from stormledger.plans.features.samples import TEST_SHARE
from stormledger.plans.tables import FINDING_COLUMNS, read_table
from stormledger.plans.training.stage import TrainingSettings, subset

RENTAL_LABEL = "rental_assistance_eligible"
RENTAL_INPUTS = (*REGISTRATION_INPUTS, *FINDING_COLUMNS)


def rental_eligibility_classifier(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Predict each inspected household's rental assistance eligibility from its application and inspection findings.

    Aid decisions are excluded from the features. Splitting by household keeps duplicates from leaking into the test set.
    """
    raw_df = read_table(spark, data_dir, "registrations")
    labeled_df = fill_nulls_with_zero(
        rules.drop_unusable_data(raw_df).filter(is_binary(RENTAL_LABEL)),
        rules.MEASURED_FINDINGS,
    )
    encoded_df = (
        ApplicationEncoder.fit(raw_df)
        .encode(labeled_df)
        .select("id", RENTAL_LABEL, *RENTAL_INPUTS)
    )
    split_df = split_by_group(
        materialize(repartition_evenly(encoded_df)), "id", TEST_SHARE, SEED
    )
    model = Forest.fit(
        subset(split_df, "train"), RENTAL_INPUTS, RENTAL_LABEL, settings.forest
    )
    return model.score(split_df, "eligible_probability", "predicted_eligible").select(
        "id", "subset", RENTAL_LABEL, "eligible_probability", "predicted_eligible"
    )
