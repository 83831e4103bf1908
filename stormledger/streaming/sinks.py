"""Idempotent sinks for streaming jobs. Each batch takes effect exactly once, even if it is retried."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from stormledger.operators.ordering import latest_per_key
from stormledger.sources.warehouse import Warehouse

COMPACTION_INTERVAL = 4

_BATCH = "_batch"
_CHANGES_PATTERN = re.compile(r"(?P<batch_id>\d{12})-changes")


def drain(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data, then stop it."""
    writer.trigger(availableNow=True).start().awaitTermination()


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, int], object],
    output_mode: str,
) -> DataStreamWriter:
    """Return a checkpointed `foreachBatch` writer. After a failure, `handler` may receive the last batch again."""
    writer = stream.writeStream.option(
        "checkpointLocation", (warehouse.root / f"progress/{name}").path
    )
    return writer.outputMode(output_mode).foreachBatch(handler)


class BatchLog:
    """A log-structured table with one part per batch. Adding the same batch again overwrites its part.

    Frequently read logs should be compacted. With `fold_every` = 4, every four batches are copied into one snapshot,
    every four such snapshots into a larger one, and so on. A reader then opens at most three parts per tier, and
    locates them by batch id. `merge` combines the rows of multiple parts, both on read and during compaction.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        fold_every: int | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._schema = schema
        self._fold_every = fold_every
        self._merge = merge

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the stored rows. Only earlier batches, which are committed, are compacted."""
        with_batch_id = batch_df.select(
            *self._schema.names, lit(batch_id).cast("long").alias(_BATCH)
        )
        stored = self._warehouse.replace(self._part(batch_id, "changes"), with_batch_id)
        snapshot_name = self._part(batch_id - 1, "snapshot")
        if (span := self._snapshot_span(batch_id)) > 1 and not self._warehouse.has(
            snapshot_name
        ):
            # Range partitioning by batch id yields few files and lets time filters skip data using Parquet statistics.
            compacted = self._open(batch_id - span, batch_id)
            self._warehouse.replace(
                snapshot_name,
                (
                    compacted
                    if self._merge
                    else compacted.sort(_BATCH, *self._schema.names)
                ),
            )
        return stored.drop(_BATCH)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or only the batches with an id less than `before`."""
        if before is None:
            matches = map(
                _CHANGES_PATTERN.fullmatch, (self._warehouse.root / self._name).names()
            )
            before = max(
                (int(match["batch_id"]) + 1 for match in matches if match), default=0
            )
        return self._open(0, before).drop(_BATCH)

    def _part(self, last_batch_id: int, part_type: str) -> str:
        return f"{self._name}/{last_batch_id:012d}-{part_type}"

    def _snapshot_span(self, end: int) -> int:
        """Return the number of batches in the snapshot ending just before batch `end`, or 1 if none ends there."""
        span = 1
        while self._fold_every and end and end % (span * self._fold_every) == 0:
            span *= self._fold_every
        return span

    def _open(self, start: int, end: int) -> DataFrame:
        paths = []
        while end > start:
            span = self._snapshot_span(end)
            snapshot_path = 1 < span <= end - start and self._warehouse.find(
                self._part(end - 1, "snapshot")
            )
            if path := snapshot_path or self._warehouse.find(
                self._part(end - 1, "changes")
            ):
                paths.append(path)
            end -= span if snapshot_path else 1
        storage_schema = StructType([*self._schema, StructField(_BATCH, LongType())])
        df = self._warehouse.spark.read.schema(storage_schema).parquet(*paths)
        return self._merge(df) if self._merge else df


class KeyedTable(BatchLog):
    """An upsert table with one row per non-null key. Batches write changed rows; reads return the latest per key."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: str,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        super().__init__(
            warehouse,
            name,
            schema,
            fold_every,
            lambda df: latest_per_key(df, [key], [_BATCH]),
        )


class RunningTotals:
    """A small table of incrementally updated sums per group. Each batch reads only the previous batch's totals."""

    def __init__(
        self, warehouse: Warehouse, name: str, group_by: tuple[str, ...]
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._group_by = group_by

    def add(self, amounts: DataFrame, batch_id: int) -> DataFrame:
        """Add the non-grouping columns of `amounts` to the previous totals by group, and return the updated totals."""
        if previous_path := self._warehouse.find(f"{self._name}/{batch_id - 1:012d}"):
            amounts = amounts.unionByName(
                self._warehouse.spark.read.schema(amounts.schema).parquet(previous_path)
            )
        sums = [
            F.sum(column).alias(column)
            for column in amounts.columns
            if column not in self._group_by
        ]
        return self._warehouse.replace(
            f"{self._name}/{batch_id:012d}", amounts.groupBy(*self._group_by).agg(*sums)
        )
