"""Streaming jobs that consume the scoring service's case feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnotnull,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from stormledger.functions.dates import utc_date
from stormledger.functions.numeric import is_binary, ratio
from stormledger.operators.ordering import top_k
from stormledger.plans.tables import read_table
from stormledger.plans.triage.visits import priority_order, filter_scored_pending_cases
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.replay import replay
from stormledger.streaming.sinks import for_each_batch

TRIAGE_QUEUE = "triage_queue"
MODEL_MONITOR = "model_monitor"

QUEUE_LENGTH = 100
MONITORED_DAYS = 7

_QUEUE_COLUMNS = (
    "case_id",
    "disaster_number",
    "state",
    "zip_code",
    "repair_probability",
    "predicted_loss_log",
)


def maintain_triage_queue(cases: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain a queue of the highest-priority pending cases for each disaster.

    The stored queue is the only state: each micro-batch's top cases are merged into it and re-ranked. Updates are
    idempotent, because rows from a replayed batch are deduplicated.
    """

    def select_top_cases(candidates: DataFrame) -> DataFrame:
        return top_k(
            candidates, ["disaster_number"], priority_order(), QUEUE_LENGTH, "priority"
        )

    def update_queue(batch_df: DataFrame, _batch_id: int) -> None:
        queue_df = select_top_cases(batch_df)
        if warehouse.has(TRIAGE_QUEUE):
            queue_df = select_top_cases(
                warehouse.read(TRIAGE_QUEUE)
                .unionByName(queue_df)
                .drop("priority")
                .distinct()
            )
        warehouse.replace(
            TRIAGE_QUEUE,
            queue_df.select(*_QUEUE_COLUMNS[:2], "priority", *_QUEUE_COLUMNS[2:]),
        )

    return for_each_batch(
        filter_scored_pending_cases(cases).select(*_QUEUE_COLUMNS),
        warehouse,
        TRIAGE_QUEUE,
        update_queue,
        "append",
    )


def monitor_model(cases: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track prediction volume, accuracy and recall over seven-day sliding windows starting at each UTC midnight.

    Cases are pre-aggregated by day, so only the daily counts are exploded into the overlapping windows.
    """
    actual = col("actual_repairs")
    predicted = col("predicted_repairs")
    daily_counts_df = (
        cases.filter(isnotnull("registered_at") & is_binary(predicted))
        .groupBy(utc_date("registered_at").alias("day"))
        .agg(
            count("*").alias("cases"),
            count_if(predicted == 1).alias("flagged"),
            count_if(is_binary(actual)).alias("verified"),
            count_if(actual == predicted).alias("correct"),
            count_if(actual == 1).alias("in_need"),
            count_if((actual == 1) & (predicted == 1)).alias("found"),
        )
    )

    def write_metrics(batch_df: DataFrame, _batch_id: int) -> None:
        period_starts = explode(sequence(date_sub("day", MONITORED_DAYS - 1), "day"))
        metrics_df = (
            batch_df.withColumn("period_start", period_starts)
            .groupBy("period_start")
            .agg(
                *(
                    F.sum(count_col).alias(count_col)
                    for count_col in ("cases", "flagged", "verified")
                ),
                ratio(F.sum("correct"), F.sum("verified")).alias("accuracy"),
                ratio(F.sum("found"), F.sum("in_need")).alias("repairs_recall"),
            )
        )
        # Use `repartition`: `coalesce` would make the single write task build every shuffle partition's hash table.
        warehouse.replace(MODEL_MONITOR, metrics_df.repartition(1))

    return for_each_batch(
        daily_counts_df, warehouse, MODEL_MONITOR, write_metrics, "complete"
    )


def stream_triage_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the case log through `maintain_triage_queue`, and return the stored queue."""
    warehouse = Warehouse.scratch(spark)
    replay(
        maintain_triage_queue,
        [read_table(spark, data_dir, "scored_cases")],
        "case_id",
        warehouse,
    )
    return warehouse.read(TRIAGE_QUEUE)


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the case log through `monitor_model`, and return the stored metrics."""
    warehouse = Warehouse.scratch(spark)
    replay(
        monitor_model,
        [read_table(spark, data_dir, "scored_cases")],
        "case_id",
        warehouse,
    )
    return warehouse.read(MODEL_MONITOR)
