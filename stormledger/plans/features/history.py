"""Point-in-time correct training examples that prevent leakage of future data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from stormledger.functions.numeric import flag, is_binary, ratio
from stormledger.operators.joins import join_lookup
from stormledger.operators.ordering import latest_per_key, with_running_totals
from stormledger.operators.reshape import explode_records
from stormledger.operators.sizing import measure
from stormledger.plans.tables import HOUSEHOLD_COLUMNS, LABEL, STATE, read_tables
from stormledger.sources.warehouse import Warehouse

TRAINING_SET = "point_in_time_training_set"

_AREA_KEYS = ("disaster_number", "damaged_zip_code")
_APPLICATION_COLUMNS = (
    "disaster_number",
    STATE,
    "damaged_zip_code",
    *HOUSEHOLD_COLUMNS,
)


def write_training_set(
    intake_events: DataFrame, inspection_events: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Join each household's first reported label to its application as of the inspection time, and write the result.

    Each example also gets the count and repair rate of the other examples in its disaster and ZIP code whose
    labels had arrived by then. Inspected households with no prior application are counted in a coverage report.
    """
    labelled_events = inspection_events.dropna(subset=["id", "inspected_at"]).filter(
        is_binary(LABEL)
    )
    first_event = F.min(struct("received_at", "event_id", "inspected_at", LABEL)).alias(
        "first"
    )
    inspections = labelled_events.groupBy("id").agg(first_event).select("id", "first.*")
    inspections = measure(
        inspections.toDF(
            "id", "reported_at", "inspection_event_id", "inspected_at", "target"
        )
    )

    applications = intake_events.dropna(subset=["id", "submitted_at"])
    applications = applications.select(
        "id", "submitted_at", "event_id", "received_at", *_APPLICATION_COLUMNS
    )
    prior_applications = join_lookup(applications, inspections, ["id"], "inner").filter(
        col("received_at") < col("inspected_at")
    )
    examples = measure(
        latest_per_key(
            prior_applications.drop("received_at"), ["id"], ["submitted_at", "event_id"]
        )
    )

    coverage = {
        "visited_households": inspections.rows,
        "without_application": inspections.rows - examples.rows,
    }
    metrics = [lit(count).cast("long").alias(name) for name, count in coverage.items()]
    warehouse.report(
        "training_set_coverage",
        warehouse.spark.range(1, numPartitions=1).select(*metrics),
    )
    training_set = examples.table.join(
        _compute_area_history(examples.table), "id", "left"
    ).select(
        *(
            "id",
            col("event_id").alias("intake_event_id"),
            "inspection_event_id",
            "inspected_at",
            "target",
            *_APPLICATION_COLUMNS,
        ),
        coalesce("area_visits", lit(0)).alias("area_visits"),
        "area_repair_rate",
    )
    return warehouse.replace(TRAINING_SET, training_set)


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples from the feeds, using only features available before each inspection."""
    feeds = read_tables(spark, data_dir, "intake_events", "inspection_events")
    return write_training_set(**feeds, warehouse=Warehouse.scratch(spark))


def _compute_area_history(examples: DataFrame) -> DataFrame:
    """Compute each example's prior area inspection count and repair rate, using running totals to avoid a self-join.

    Each example emits a lookup event when inspected and a label event when reported. On ties, lookups sort first.
    """
    target = col("target")
    events = [
        {"moment": col("inspected_at"), "answers": 0, "repairs": 0 * target},
        {"moment": col("reported_at"), "answers": 1, "repairs": target},
    ]
    includes_self = flag(col("reported_at") < col("inspected_at")).alias("own")
    timeline = examples.dropna(subset=list(_AREA_KEYS)).select(
        "id", *_AREA_KEYS, "target", includes_self, explode_records(events)
    )
    totals = with_running_totals(
        timeline,
        _AREA_KEYS,
        ["moment", "answers", "id"],
        {"known": "answers", "needed": "repairs"},
    )
    prior_count = col("known") - col("own")
    return totals.filter(col("answers") == 0).select(
        "id",
        prior_count.alias("area_visits"),
        ratio(col("needed") - col("own") * target, prior_count).alias(
            "area_repair_rate"
        ),
    )
