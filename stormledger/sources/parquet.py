"""Parquet I/O, with optional bucketing to avoid shuffles in joins and aggregations on the bucket key.

Spark stores bucketing metadata in its catalog, not with the files. This module records it in a marker file and
registers a catalog table only while writing or opening the directory, so no metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stormledger.operators.joins import join_lookup
from stormledger.operators.reshape import union_all
from stormledger.operators.sizing import SizedTable
from stormledger.sources.files import Folder

_LAYOUT_MARKER = "_BUCKETS-"
_PARTS = ("bucketed", "apart")
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing layout. Tables with the same spec hash each key to the same one of `count` buckets.

    `apart` lists hot keys that would skew the bucket sizes. Their rows are stored separately, unbucketed.
    """

    key: str
    count: int
    apart: SizedTable | None = None


def write_parquet(df: DataFrame, path: str, buckets: BucketSpec | None = None) -> None:
    """Write `df` to a new directory. Data already partitioned to match `buckets` is not reshuffled."""
    if buckets is None:
        df.write.parquet(path)
        return
    if buckets.apart and buckets.apart.rows:
        non_skewed_df, skewed_df = (
            join_lookup(df, buckets.apart, [buckets.key], how)
            for how in ("left_anti", "left_semi")
        )
        write_parquet(
            non_skewed_df, f"{path}/{_PARTS[0]}", BucketSpec(buckets.key, buckets.count)
        )
        write_parquet(skewed_df, f"{path}/{_PARTS[1]}")
        return
    writer = df.repartition(buckets.count, buckets.key).write.bucketBy(
        buckets.count, buckets.key
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=Folder(df.sparkSession, path).uri
        )
    Folder(df.sparkSession, path).add_marker(
        f"{_LAYOUT_MARKER}{buckets.count}-{buckets.key}"
    )


def write_split_by_flag(
    df: DataFrame, flag_col: str, folder: Folder
) -> tuple[Folder, Folder]:
    """Write `df` to `folder` partitioned by the non-null `flag_col`, and return the true and false directories.

    The data files omit the flag. The write takes a single pass: each task keeps a writer open for both values,
    because Spark would otherwise sort all rows by the flag first.
    """
    spark = df.sparkSession
    view_name = f"stormledger_{uuid.uuid4().hex}"
    # Set the config in a cloned session, because changing it would break concurrent writes.
    df.createTempView(view_name)
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_df = cloned_session.table(view_name)
    spark.catalog.dropTempView(view_name)
    # Spark falls back to sorting as soon as this many files are open.
    cloned_session.conf.set(_MAX_WRITERS_CONF, 3)
    cloned_df.write.partitionBy(flag_col).parquet(folder.path)
    true_folder = folder / f"{flag_col}=true"
    false_folder = folder / f"{flag_col}=false"
    true_folder.create()
    false_folder.create()
    return true_folder, false_folder


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a directory written by `write_parquet`. Pass `schema` to skip schema inference."""
    return union_all(read_parts(spark, path, schema))


def read_parts(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> list[DataFrame]:
    """Like `read_parquet`, but return any hot-key rows as a second DataFrame so that the first stays bucketed."""
    has_hot_keys = (Folder(spark, path) / _PARTS[1]).exists()
    paths = [f"{path}/{part}" for part in _PARTS] if has_hot_keys else [path]
    return [_read_part(spark, part_path, schema) for part_path in paths]


def _read_part(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    folder = Folder(spark, path)
    unbucketed_df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    markers = folder.names(f"{_LAYOUT_MARKER}*")
    if not markers:
        return unbucketed_df
    num_buckets, key = markers[0].removeprefix(_LAYOUT_MARKER).split("-", 1)
    table_ddl = f"({unbucketed_df.schema.toDDL()}) USING parquet CLUSTERED BY (`{key}`) INTO {int(num_buckets)} BUCKETS"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} {table_ddl} LOCATION :path",
            {"path": folder.uri},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are preserved."""
    table_name = f"stormledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
