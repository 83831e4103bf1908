"""Streaming triage: maintain a prioritized inspection worklist from the application and visit feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, isnotnull, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from stormledger.operators.ordering import with_row_number
from stormledger.operators.reshape import union_all
from stormledger.plans.tables import (
    HOUSEHOLD_COLUMNS,
    STATE,
    read_table,
    read_tables,
    build_schema,
)
from stormledger.plans.training.stage import TrainingSettings
from stormledger.plans.triage.scoring import ApplicationScorer, train_scorer
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.replay import replay
from stormledger.streaming.sinks import KeyedTable, for_each_batch

_WORKLIST_COLUMNS = ("id", "event_id", "disaster_number", "state", "repair_probability")


def maintain_worklist(
    applications: DataFrame,
    visits: DataFrame,
    warehouse: Warehouse,
    scorer: ApplicationScorer | None = None,
) -> DataStreamWriter:
    """Score each household's latest application, and remove it from the worklist once any visit is reported.

    The state store holds one row per household: its latest application and a visited flag. Both aggregates are
    insensitive to message order and duplicates, so a batch only needs to rescore the households it contains.
    """
    scorer = scorer or ApplicationScorer.load(warehouse)
    application = struct(
        "submitted_at", "event_id", "disaster_number", STATE, *HOUSEHOLD_COLUMNS
    ).alias("application")
    messages = union_all(
        [applications.select("id", application), visits.select("id")]
    ).filter(isnotnull("id"))
    households = messages.groupBy("id").agg(
        F.max("application").alias("latest"),
        bool_or(isnull("application")).alias("visited"),
    )
    scored = scorer.score(
        households.filter(isnotnull("latest")).select("id", "visited", "latest.*")
    )
    return for_each_batch(
        scored, warehouse, "worklist", _worklist_table(warehouse).add, "update"
    )


def current_worklist(warehouse: Warehouse) -> DataFrame:
    """Return unvisited households with a `priority` rank per disaster, highest repair probability first."""
    pending = (
        _worklist_table(warehouse)
        .read()
        .filter(~col("visited"))
        .select(*_WORKLIST_COLUMNS)
    )
    return with_row_number(
        pending, ["disaster_number"], [desc("repair_probability"), "id"], "priority"
    )


def stream_inspection_worklist(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train and publish a scorer, replay both feeds through `maintain_worklist`, and return the worklist."""
    warehouse = Warehouse.scratch(spark)
    train_scorer(
        read_table(spark, data_dir, "registrations"),
        warehouse,
        settings,
        with_loss=False,
    )
    feeds = read_tables(spark, data_dir, "intake_events", "inspection_events")
    job = partial(maintain_worklist, scorer=ApplicationScorer.load(warehouse))
    replay(job, list(feeds.values()), "received_at", warehouse)
    return current_worklist(warehouse)


def _worklist_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse,
        "worklist",
        build_schema(_WORKLIST_COLUMNS).add("visited", "boolean"),
        "id",
    )
