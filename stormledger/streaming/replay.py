"""Replay archived data through a streaming job, for backfills and restart testing.

The archive is split into several batches. The job is started before each batch and stopped after it, so every
run after the first has to recover from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from stormledger.operators.reshape import union_all
from stormledger.session import new_scratch_path
from stormledger.sources.csv_lines import restore_files
from stormledger.sources.files import Folder
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.sinks import drain

REPLAY_BATCHES = 3


def replay(
    job: Callable[..., DataStreamWriter],
    feeds: Sequence[DataFrame],
    arrival_column: str,
    warehouse: Warehouse,
) -> None:
    """Run `job(*streams, warehouse)` over the feeds in order of `arrival_column`, a non-null timestamp or number."""
    spark = warehouse.spark
    inboxes = [new_scratch_path(spark) for _ in feeds]
    for period_filter in build_period_filters(feeds, arrival_column):
        for feed, inbox in zip(feeds, inboxes):
            feed.filter(period_filter).write.mode("append").parquet(inbox)
        streams = [
            spark.readStream.schema(feed.schema).parquet(inbox)
            for feed, inbox in zip(feeds, inboxes)
        ]
        drain(job(*streams, warehouse))


def replay_files(
    job: Callable[[str, Warehouse], DataStreamWriter],
    lines: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Run `job(inbox, warehouse)` over the CSV files archived in `lines`, in file name order."""
    spark = warehouse.spark
    inbox = Folder(spark, new_scratch_path(spark))
    inbox.create()
    file_count = lines.select("file_name").distinct().count()
    for start, end in pairwise(
        file_count * batch_index // REPLAY_BATCHES
        for batch_index in range(REPLAY_BATCHES + 1)
    ):
        if end > start:
            restore_files(
                lines, (inbox / f"up-to-{end}").path, exports=range(start + 1, end + 1)
            )
        drain(job(inbox.path, warehouse))


def build_period_filters(
    feeds: Sequence[DataFrame], arrival_column: str
) -> list[Column]:
    """Return filters that split the full range of `arrival_column` into equal, consecutive periods."""
    arrival = col(arrival_column)
    data_type = feeds[0].schema[arrival_column].dataType
    arrivals = union_all(
        feed.select(arrival.cast("long").alias(arrival_column)) for feed in feeds
    )
    earliest, latest = (
        bound or 0
        for bound in arrivals.agg(F.min(arrival_column), F.max(arrival_column)).first()
    )
    boundaries = [
        lit(earliest + (latest - earliest) * batch_index // REPLAY_BATCHES).cast(
            data_type
        )
        for batch_index in range(1, REPLAY_BATCHES)
    ]
    middle_filters = [
        (arrival >= start) & (arrival < end) for start, end in pairwise(boundaries)
    ]
    return [arrival < boundaries[0], *middle_filters, arrival >= boundaries[-1]]
