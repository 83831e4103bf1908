"""Streaming jobs for applications and their corrections. Redelivered messages are counted only once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from stormledger.functions.dates import MICROS_PER_DAY, micros_between, utc_date
from stormledger.functions.numeric import flag
from stormledger.operators.ordering import latest_per_key
from stormledger.plans.tables import (
    HOUSEHOLD_COLUMNS,
    INCOME,
    LOCATION_COLUMNS,
    STATE,
    read_table,
    build_schema,
)
from stormledger.plans.training.stage import TrainingSettings
from stormledger.plans.triage.scoring import ApplicationScorer, train_scorer
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.deliveries import deduplicate_messages
from stormledger.streaming.replay import replay
from stormledger.streaming.sinks import (
    COMPACTION_INTERVAL,
    BatchLog,
    RunningTotals,
    for_each_batch,
)

DAILY_INTAKE = "daily_intake"
INTAKE_SCORES = "intake_scores"

_SCORE_COLUMNS = ("event_id", "id", "state", "repair_probability", "predicted_repairs")


def count_daily_intake(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain message counts per state and UTC submission date: total, missing income, and over a day late."""
    is_late = micros_between("submitted_at", "received_at") > MICROS_PER_DAY
    increments = messages.filter(isnotnull("submitted_at")).select(
        "event_id",
        utc_date("submitted_at").alias("submitted_date"),
        col(STATE).alias("state"),
        lit(1).cast("long").alias("messages"),
        flag(isnull(INCOME)).alias("income_missing"),
        flag(is_late).alias("late_messages"),
    )
    totals = RunningTotals(
        warehouse, "daily_intake_totals", ("submitted_date", "state")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace(DAILY_INTAKE, totals.add(batch_df.drop("event_id"), batch_id))

    return for_each_batch(
        deduplicate_messages(increments),
        warehouse,
        DAILY_INTAKE,
        process_batch,
        "update",
    )


def current_applications(warehouse: Warehouse) -> BatchLog:
    """Return the table of each household's latest application, version count and first submission time."""
    columns = (
        "id",
        "event_id",
        "submitted_at",
        "first_submitted_at",
        "versions",
        *LOCATION_COLUMNS,
        *HOUSEHOLD_COLUMNS,
    )
    return BatchLog(
        warehouse,
        "current_applications",
        build_schema(columns),
        COMPACTION_INTERVAL,
        _get_latest_applications,
    )


def track_applications(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert messages into `current_applications`. A late-arriving older message never overwrites a newer one."""
    deduplicated = deduplicate_messages(
        messages.filter(isnotnull("id")).drop("received_at")
    )
    versions = deduplicated.withColumns(
        {"first_submitted_at": col("submitted_at"), "versions": lit(1).cast("long")}
    )
    return for_each_batch(
        versions,
        warehouse,
        "current_applications",
        current_applications(warehouse).add,
        "update",
    )


def score_applications(
    messages: DataFrame, warehouse: Warehouse, scorer: ApplicationScorer | None = None
) -> DataStreamWriter:
    """Append a repair score for each message. `scorer` defaults to the one published in the warehouse."""
    scorer = scorer or ApplicationScorer.load(warehouse)
    scored = scorer.score(
        deduplicate_messages(
            messages.select("event_id", "id", STATE, *HOUSEHOLD_COLUMNS)
        )
    )
    return for_each_batch(
        scored, warehouse, INTAKE_SCORES, _score_log(warehouse).add, "update"
    )


def stored_scores(warehouse: Warehouse) -> DataFrame:
    """Return the scores written by `score_applications`."""
    return _score_log(warehouse).read()


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the intake feed through `count_daily_intake`, and return the stored counts."""
    warehouse = Warehouse.scratch(spark)
    replay(
        count_daily_intake,
        [read_table(spark, data_dir, "intake_events")],
        "received_at",
        warehouse,
    )
    return warehouse.read(DAILY_INTAKE)


def stream_latest_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the intake feed through `track_applications`, and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    replay(
        track_applications,
        [read_table(spark, data_dir, "intake_events")],
        "received_at",
        warehouse,
    )
    return current_applications(warehouse).read()


def stream_score_intake(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train and publish a scorer, replay the intake feed through `score_applications`, and return the scores."""
    warehouse = Warehouse.scratch(spark)
    train_scorer(
        read_table(spark, data_dir, "registrations"),
        warehouse,
        settings,
        with_loss=False,
    )
    job = partial(score_applications, scorer=ApplicationScorer.load(warehouse))
    replay(
        job, [read_table(spark, data_dir, "intake_events")], "received_at", warehouse
    )
    return stored_scores(warehouse)


def _get_latest_applications(versions: DataFrame) -> DataFrame:
    aggregates = {"_first": F.min("first_submitted_at"), "_versions": F.sum("versions")}
    latest = latest_per_key(versions, ["id"], ["submitted_at", "event_id"], aggregates)
    return latest.withColumns(
        {"first_submitted_at": col("_first"), "versions": col("_versions")}
    ).drop(*aggregates)


def _score_log(warehouse: Warehouse) -> BatchLog:
    return BatchLog(warehouse, INTAKE_SCORES, build_schema(_SCORE_COLUMNS))
