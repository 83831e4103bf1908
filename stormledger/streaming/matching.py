"""Streaming interval join of applications to subsequent inspection visits, regardless of arrival order.

Spark's stream-stream join needs a watermark to emit unmatched rows, which would drop late messages,
and it cannot spread a hot key across tasks. Instead, both feeds are persisted to a log, and each batch is
joined with that log after filtering it to the relevant ids and time range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from stormledger.functions.dates import MICROS_PER_DAY, micros_between
from stormledger.operators.joins import join_lookup, join_on_key
from stormledger.operators.reshape import union_all
from stormledger.operators.sizing import materialize
from stormledger.plans.tables import LABEL, read_tables, build_schema
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.deliveries import deduplicate_messages
from stormledger.streaming.replay import replay
from stormledger.streaming.sinks import COMPACTION_INTERVAL, BatchLog, for_each_batch

MATCH_DAYS = 30

_MATCH_MICROS = MATCH_DAYS * MICROS_PER_DAY
_MATCH_COLUMNS = (
    "intake_event_id",
    "inspection_event_id",
    "id",
    "submitted_at",
    "inspected_at",
    LABEL,
)


def match_visits(
    applications: DataFrame, visits: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Join each application to the same household's visits within the next 30 days, and store the matches."""
    message_log = _message_log(warehouse)
    match_log = _match_log(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = message_log.add(batch_df, batch_id)
        min_micros, max_micros = (
            bound or 0
            for bound in incoming.agg(F.min("micros"), F.max("micros")).first()
        )
        history = message_log.read(before=batch_id).filter(
            col("micros").between(
                min_micros - _MATCH_MICROS, max_micros + _MATCH_MICROS
            )
        )
        existing = materialize(
            join_lookup(history, incoming.select("id").distinct(), ["id"], "left_semi")
        )
        messages = union_all(
            [
                incoming.withColumn("is_new", lit(True)),
                existing.withColumn("is_new", lit(False)),
            ]
        )
        match_log.add(_find_new_matches(messages), batch_id)

    def normalize_feed(
        feed: DataFrame, time_column: str, is_visit: bool, *extra_columns: str
    ) -> DataFrame:
        columns = [
            lit(is_visit).alias("is_visit"),
            "event_id",
            "id",
            unix_micros(time_column).alias("micros"),
            *extra_columns,
        ]
        return feed.dropna(subset=["id", time_column]).select(*columns)

    feeds = [
        normalize_feed(applications, "submitted_at", False),
        normalize_feed(visits, "inspected_at", True, LABEL),
    ]
    deduplicated = deduplicate_messages(union_all(feeds), ["is_visit", "event_id"])
    return for_each_batch(
        deduplicated, warehouse, "visit_matches", process_batch, "update"
    )


def current_matches(warehouse: Warehouse) -> DataFrame:
    """Return the stored matches, plus one row with null visit columns for each application not yet matched."""
    matches = _match_log(warehouse).read()
    applications = _select_applications(_message_log(warehouse).read())
    unmatched = applications.join(
        matches.select("intake_event_id").distinct(), "intake_event_id", "left_anti"
    )
    return union_all([matches, unmatched])


def stream_application_inspection_match(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay both feeds through `match_visits`, and return the matches and the unmatched applications."""
    warehouse = Warehouse.scratch(spark)
    feeds = read_tables(spark, data_dir, "intake_events", "inspection_events")
    replay(match_visits, list(feeds.values()), "received_at", warehouse)
    return current_matches(warehouse)


def _find_new_matches(messages: DataFrame) -> DataFrame:
    """Return the matches where at least one side is new. Earlier batches have already stored the rest.

    A visit joins only to applications in the same or previous 30-day bucket, and an existing visit joins only to new
    applications. This avoids joining a household with many messages against its entire history.
    """

    def build_join_key(periods_back: int, application_is_new: Column) -> Column:
        period = floor(col("micros") / _MATCH_MICROS) - periods_back
        return struct(
            "id", period.alias("period"), application_is_new.alias("application_is_new")
        )

    new_application_keys, old_application_keys = (
        [build_join_key(offset, lit(is_new)) for offset in (0, 1)]
        for is_new in (True, False)
    )
    join_keys = when(
        col("is_new"), array(*new_application_keys, *old_application_keys)
    ).otherwise(array(*new_application_keys))
    visits = messages.filter("is_visit").select(
        explode(join_keys).alias("meeting"),
        col("event_id").alias("inspection_event_id"),
        timestamp_micros("micros").alias("inspected_at"),
        LABEL,
    )
    applications = _select_applications(
        messages, build_join_key(0, col("is_new")).alias("meeting")
    )
    wait_micros = micros_between("submitted_at", "inspected_at")
    return join_on_key([applications, visits], "meeting").filter(
        wait_micros.between(0, _MATCH_MICROS)
    )


def _select_applications(messages: DataFrame, *extra_columns: Column) -> DataFrame:
    return messages.filter(~col("is_visit")).select(
        "id",
        col("event_id").alias("intake_event_id"),
        timestamp_micros("micros").alias("submitted_at"),
        *extra_columns,
    )


def _message_log(warehouse: Warehouse) -> BatchLog:
    schema = build_schema(("event_id", "id", "micros", LABEL)).add(
        "is_visit", "boolean"
    )
    return BatchLog(warehouse, "match_messages", schema, COMPACTION_INTERVAL)


def _match_log(warehouse: Warehouse) -> BatchLog:
    return BatchLog(warehouse, "visit_matches", build_schema(_MATCH_COLUMNS))
