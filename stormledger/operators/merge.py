"""Merge a change feed into a table. Within `merge_with_bloom_filter`, only rows that may change are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from stormledger.operators.joins import join_lookup
from stormledger.operators.reshape import union_all
from stormledger.operators.sizing import SizedTable
from stormledger.session import broadcast_bytes
from stormledger.sources.files import Folder
from stormledger.sources.parquet import read_parquet, write_split_by_flag
from stormledger.sources.warehouse import Warehouse

_FILTER_ROW_BYTES = 16
_MAY_CHANGE_COL = "may_change"


def merge_with_bloom_filter(
    warehouse: Warehouse,
    name: str,
    changes: Sequence[SizedTable],
    key: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    adds_rows: bool = False,
) -> DataFrame:
    """Replace the table `name` with `merge_fn(table)`, which must not modify rows whose key is absent from `changes`.

    The table is scanned once. Rows excluded by a Bloom filter of the changed keys go directly into the new version,
    and `merge_fn` receives only the rest. Broadcastable changes skip the filter unless `adds_rows` is set, as the merge
    would then rescan the whole table to identify new keys. Returns the table as stored.
    """
    spark = warehouse.spark
    stored_df = warehouse.read(name)
    if not adds_rows and all(batch.can_broadcast for batch in changes):
        return warehouse.replace(name, merge_fn(stored_df))
    # The union widens the column types to the merged schema, which the files of unchanged rows must match.
    target_df = union_all(
        [stored_df, *(batch.table.limit(0) for batch in changes)]
    ).select(*stored_df.columns)

    def write_version(path: str) -> None:
        staging_dir = Folder(spark, f"{path}-parts").claim()
        candidates_dir, unchanged_dir = write_split_by_flag(
            _flag_merge_candidates(target_df, changes, key),
            _MAY_CHANGE_COL,
            staging_dir,
        )
        unchanged_dir.move_to(Folder(spark, path))
        merged_df = merge_fn(read_parquet(spark, candidates_dir.path, target_df.schema))
        merged_df.select(*target_df.columns).write.mode("append").parquet(path)
        staging_dir.remove()

    return read_parquet(spark, warehouse.publish(name, write_version), target_df.schema)


def upsert(table: DataFrame, changes: SizedTable, key: str) -> DataFrame:
    """Replace all stored rows of each changed key with its single row in `changes`, or insert it if the key is new.

    The table's `origin` column, initially 'kept', becomes 'updated' or 'inserted'. A key inserted by an earlier
    merge stays 'inserted', so the upsert is idempotent.
    All keys of `table` are shuffled, so use `merge_with_bloom_filter` for large tables.
    """
    changed_keys = replace(changes, table=changes.table.select(key))
    existing_keys_df = (
        table.filter(col("origin") != "inserted")
        .select(key)
        .distinct()
        .withColumn("origin", lit("updated"))
    )
    incoming_df = changes.table.join(existing_keys_df, key, "left").fillna(
        {"origin": "inserted"}
    )
    return join_lookup(table, changed_keys, [key], "left_anti").unionByName(incoming_df)


def update_matching(table: DataFrame, changes: SizedTable, key: str) -> DataFrame:
    """Update all rows matching a changed key with its new values, including nulls. No rows are inserted."""
    update_cols = [column for column in changes.table.columns if column != key]
    updates_df = changes.table.select(key, struct(*update_cols).alias("_new"))
    joined_df = join_lookup(table, replace(changes, table=updates_df), [key])
    new_values = col("_new")
    return joined_df.withColumns(
        {
            column: when(new_values.isNotNull(), new_values[column]).otherwise(
                col(column)
            )
            for column in update_cols
        }
    ).drop("_new")


def find_unmatched_events(
    events_df: DataFrame, table: DataFrame, key: str, screened: bool = False
) -> DataFrame:
    """Return the events whose key is null or not in the table.

    The table is first semi-joined to the event keys. Set `screened` if it is prefiltered, as in `merge_with_bloom_filter`.
    """
    existing_keys_df = table.select(key)
    if not screened:
        existing_keys_df = join_lookup(
            existing_keys_df,
            events_df.select(key).dropna().distinct(),
            [key],
            "left_semi",
        )
    return join_lookup(events_df, existing_keys_df.distinct(), [key], "left_anti")


def _flag_merge_candidates(
    table: DataFrame, changes: Sequence[SizedTable], key: str
) -> DataFrame:
    """Flag rows that match a Bloom filter of the changed keys. Saturation adds false positives, never false negatives."""
    max_words = broadcast_bytes(table.sparkSession) // _FILTER_ROW_BYTES
    # Empty words are not stored, so small change sets can use the maximum filter size to minimise false positives.
    all_broadcastable = all(batch.can_broadcast for batch in changes)
    num_words = max(
        (
            max_words
            if all_broadcastable
            else min(sum(batch.rows for batch in changes), max_words)
        ),
        1,
    )
    # The union coerces the keys to the common type in which they are compared.
    keys_df = union_all(
        [table.select(key).limit(0), *(batch.table.select(key) for batch in changes)]
    )
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), num_words)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    bloom_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return table.join(bloom_df, is_bit_set, "left").select(
        *table.columns, isnotnull("_word").alias(_MAY_CHANGE_COL)
    )
