"""Streaming jobs for inspection reports. Redelivered messages are counted only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from stormledger.operators.clean import (
    Requirements,
    fill_nulls_with_zero,
    first_failed_requirement,
    filter_eligible,
)
from stormledger.operators.joins import join_lookup
from stormledger.operators.sizing import measure
from stormledger.plans.cleaning.rules import MEASURED_FINDINGS, required_row_conditions
from stormledger.plans.reports.repairs import with_repair_rate
from stormledger.plans.tables import LABEL, SCHEMAS, STATE, read_table, build_schema
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.deliveries import batch_timestamp, deduplicate_messages
from stormledger.streaming.replay import replay
from stormledger.streaming.sinks import (
    COMPACTION_INTERVAL,
    BatchLog,
    RunningTotals,
    for_each_batch,
)

REPAIR_RATES = "repair_rates"

_REPORT_LOG_NAME = "inspection_reports"
_OUTCOME_COLUMNS = ("id", "state", LABEL, "stamp", "previous_stamp")


def clean_inspections(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate reports, fill null amounts with 0, and append each to the clean or quarantine table.

    Both tables are backed by one log, so a batch is written to them atomically.
    """
    validated = fill_nulls_with_zero(
        deduplicate_messages(reports), MEASURED_FINDINGS
    ).withColumn("reason", first_failed_requirement(_report_requirements()))
    return for_each_batch(
        validated, warehouse, _REPORT_LOG_NAME, _report_log(warehouse).add, "update"
    )


def clean_reports(warehouse: Warehouse) -> DataFrame:
    """Return the valid reports written by `clean_inspections`."""
    return _report_log(warehouse).read().filter(isnull("reason")).drop("reason")


def quarantined_reports(warehouse: Warehouse) -> DataFrame:
    """Return the reports missing a label, id or state, each with its rejection `reason`."""
    return _report_log(warehouse).read().filter(isnotnull("reason"))


def track_repair_rates(reports: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally update the repair rate per state, using each household's latest valid inspection.

    The state store holds each household's latest inspection and the timestamps of the batches it appeared in. Each
    batch adds its households' outcomes to the totals. For previously seen households, it retracts the outcomes added
    by their previous batch, which is the only history it reads. Reprocessing a batch is idempotent.
    """
    outcome_log = BatchLog(
        warehouse,
        "counted_verdicts",
        build_schema(_OUTCOME_COLUMNS),
        COMPACTION_INTERVAL,
    )
    totals = RunningTotals(warehouse, "repair_totals", ("state",))

    def to_deltas(outcomes: DataFrame, sign: int) -> DataFrame:
        count_delta = lit(sign).cast("long")
        return outcomes.select(
            "state",
            count_delta.alias("total"),
            (count_delta * col(LABEL)).alias("repairs_needed"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_outcomes = outcome_log.add(batch_df, batch_id)
        deltas = to_deltas(new_outcomes, 1)
        previous_keys = measure(
            new_outcomes.select("id", col("previous_stamp").alias("stamp")).dropna()
        )
        if previous_keys.rows:
            min_timestamp, max_timestamp = previous_keys.table.agg(
                F.min("stamp"), F.max("stamp")
            ).first()
            history = outcome_log.read(before=batch_id).filter(
                col("stamp").between(min_timestamp, max_timestamp)
            )
            deltas = deltas.union(
                to_deltas(
                    join_lookup(history, previous_keys, ["id", "stamp"], "left_semi"),
                    -1,
                )
            )
        warehouse.replace(
            REPAIR_RATES,
            with_repair_rate(totals.add(deltas, batch_id).filter(col("total") > 0)),
        )

    visits = filter_eligible(reports, _report_requirements()).withColumns(
        {"state": col(STATE), "stamp": batch_timestamp()}
    )
    households = visits.groupBy("id").agg(
        F.max(struct("inspected_at", "event_id", "state", LABEL)).alias("latest"),
        array_max(array_remove(collect_set("stamp"), batch_timestamp())).alias(
            "previous_stamp"
        ),
    )
    changes = households.select(
        "id", "latest.*", batch_timestamp().alias("stamp"), "previous_stamp"
    )
    return for_each_batch(changes, warehouse, REPAIR_RATES, process_batch, "update")


def read_repair_rates(warehouse: Warehouse) -> DataFrame:
    """Return the rates written by `track_repair_rates`, for states that still have at least one household."""
    return warehouse.read(REPAIR_RATES)


def stream_clean_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inspection feed through `clean_inspections`, and return the clean table."""
    warehouse = Warehouse.scratch(spark)
    replay(
        clean_inspections,
        [read_table(spark, data_dir, "inspection_events")],
        "received_at",
        warehouse,
    )
    return clean_reports(warehouse)


def stream_repair_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the inspection feed through `track_repair_rates`, and return the stored rates."""
    warehouse = Warehouse.scratch(spark)
    replay(
        track_repair_rates,
        [read_table(spark, data_dir, "inspection_events")],
        "received_at",
        warehouse,
    )
    return read_repair_rates(warehouse)


def _report_requirements() -> Requirements:
    return {
        reason: condition
        for reason, condition in required_row_conditions().items()
        if reason in ("no_label", "no_id", "no_state")
    }


def _report_log(warehouse: Warehouse) -> BatchLog:
    return BatchLog(
        warehouse,
        _REPORT_LOG_NAME,
        build_schema(SCHEMAS["inspection_events"].names).add("reason", "string"),
    )
