"""Stream ingestion helpers: size-limited micro-batches and deduplication of redelivered messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, struct, unix_micros
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES = 64 * 2**30


def batched_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a file stream reader that limits each micro-batch to about `batch_bytes`."""
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def batch_timestamp() -> Column:
    """Return the micro-batch timestamp in epoch microseconds. It is constant within a batch and across its retries."""
    return unix_micros(current_timestamp())


def deduplicate_messages(
    messages: DataFrame, keys: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Deduplicate messages on the non-null `keys`, emitting each in the batch where it first appears.

    Requires update output mode. Uses an aggregation because Spark partially aggregates before the shuffle, whereas
    `dropDuplicates` would send every duplicate of a hot key to a single task.
    """
    payload = first(
        struct(*(column for column in messages.columns if column not in keys))
    ).alias("_message")
    grouped = messages.withColumn("_stamp", batch_timestamp()).groupBy(*keys)
    aggregated = grouped.agg(
        payload, (F.min("_stamp") == F.max("_stamp")).alias("_is_new")
    )
    return (
        aggregated.filter("_is_new")
        .select(*keys, "_message.*")
        .select(*messages.columns)
    )
