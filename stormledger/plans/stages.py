"""Orchestrate the four pipeline stages. Each reads the previous stage's stored output, so it can also run alone."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stormledger.operators.reshape import cross_join_summaries
from stormledger.plans.cleaning.stage import BASE_TABLE, CleaningSettings, clean_stage
from stormledger.plans.features.matrix import MATRIX_TABLE, read_exported_matrix
from stormledger.plans.ingest.load import RAW_TABLE, load_stage, restore_csv_exports
from stormledger.plans.reports.stage import ANALYSED_TABLES, analysis_stage
from stormledger.plans.training.stage import TrainingSettings, model_stage
from stormledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("load", "clean", "analyze", "train")


def run_stages(
    warehouse: Warehouse,
    stages: Sequence[str] = STAGES,
    csv_path: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
    training: TrainingSettings = TrainingSettings(),
    column_binding: str = "position",
) -> None:
    """Run the selected stages in pipeline order, overwriting the output of previous runs.

    Only the load stage uses `csv_path` and `column_binding`. Downstream stages fail fast if their input is missing.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {', '.join(STAGES)}."
        )
    if "load" in stages and csv_path is None:
        raise ValueError("The load stage needs the path of the CSV exports.")
    stage_runners = {
        "load": lambda: load_stage(csv_path, warehouse, column_binding),
        "clean": lambda: clean_stage(warehouse.read(RAW_TABLE), warehouse, cleaning),
        "analyze": lambda: analysis_stage(
            warehouse.read_alike(ANALYSED_TABLES), warehouse
        ),
        "train": lambda: model_stage(
            read_exported_matrix(warehouse), warehouse, training
        ),
    }
    for stage in STAGES:
        if stage in stages:
            log.info("run %s: %s started", warehouse.run_id, stage)
            stage_runners[stage]()
            log.info("run %s: %s finished", warehouse.run_id, stage)


def run_summary(warehouse: Warehouse) -> DataFrame:
    """Return a single row with the stages' output row counts and the model metrics."""
    tables = {
        "raw_rows": RAW_TABLE,
        "clean_rows": BASE_TABLE,
        "feature_rows": MATRIX_TABLE,
    }
    count_dfs = [
        warehouse.read(table).agg(count("*").alias(name))
        for name, table in tables.items()
    ]
    metrics_df = warehouse.read("reports/model_scores").select(
        "complete_rows", "loss_rows", "accuracy", "majority_accuracy", "r2_log"
    )
    return cross_join_summaries([*count_dfs, metrics_df])


def run_all_stages(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Run all four stages on the archived CSV exports and return the run summary."""
    warehouse = Warehouse.scratch(spark)
    run_stages(
        warehouse, csv_path=restore_csv_exports(spark, data_dir), training=settings
    )
    return run_summary(warehouse)
