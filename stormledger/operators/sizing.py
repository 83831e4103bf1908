"""Checkpointing with size metrics, and bounded collects to the driver."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from stormledger.session import (
    broadcast_bytes,
    new_scratch_path,
    shared_folder,
    shuffle_partitions,
    single_task_bytes,
)
from stormledger.sources.files import Folder

_FIXED_FIELD_BYTES = 8


@dataclass(frozen=True)
class SizedTable:
    """A checkpointed DataFrame with its measured size, used to choose join and ranking strategies."""

    table: DataFrame
    rows: int
    size_bytes: int

    @property
    def can_broadcast(self) -> bool:
        return self.size_bytes <= broadcast_bytes(self.table.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        return self.size_bytes <= single_task_bytes(self.table.sparkSession)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared checkpoint directory, so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def measure(df: DataFrame | SizedTable) -> SizedTable:
    """Materialize `df`, counting its rows and bytes during the write. A `SizedTable` is returned unchanged."""
    if isinstance(df, SizedTable):
        return df
    row_bytes = sum(
        _variable_bytes(df.schema),
        lit(_FIXED_FIELD_BYTES * len(df.columns)).cast("long"),
    )
    observed_df = df.observe("size", count("*"), coalesce(F.sum(row_bytes), lit(0)))
    checkpointed_df = materialize(observed_df)
    # An `Observation` would wait for a listener event, which a busy cluster may drop.
    size_metrics = observed_df._jdf.queryExecution().observedMetrics().apply("size")
    return SizedTable(checkpointed_df, size_metrics.getLong(0), size_metrics.getLong(1))


def materialize_parquet(df: DataFrame, parent_dir: Folder | None = None) -> DataFrame:
    """Materialize `df` as Parquet, so later passes over a wide table benefit from column pruning.

    Writes to a new directory under `parent_dir`, or under the shared directory by default.
    """
    path = (
        (parent_dir / uuid.uuid4().hex).path
        if parent_dir
        else new_scratch_path(df.sparkSession)
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_evenly(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition rows evenly across all tasks, ahead of work that costs far more per row than the shuffle.

    Spark sizes partitions by bytes, which leaves cores idle when scoring narrow rows with a large tree ensemble.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *partition_cols)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a summary of at most `limit` rows. Raise `ValueError` rather than truncate a larger one."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return rows


def _variable_bytes(schema: StructType) -> list[Column]:
    def get_byte_length(field: StructField) -> Column:
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        return coalesce(
            octet_length(to_json(field.name) if is_nested else field.name), lit(0)
        )

    variable_length_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    return [
        get_byte_length(field)
        for field in schema
        if isinstance(field.dataType, variable_length_types)
    ]
