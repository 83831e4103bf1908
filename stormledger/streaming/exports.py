"""Streaming ingestion of CSV exports from a landing directory into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from stormledger.operators.reshape import union_all
from stormledger.plans.tables import RAW_COLUMNS, SCHEMAS, read_table, build_schema
from stormledger.sources.csv_ingest import parse_valid_records
from stormledger.sources.csv_lines import number_lines, scan_lines, with_archived_names
from stormledger.sources.warehouse import Warehouse
from stormledger.streaming.deliveries import BATCH_BYTES, batched_stream_reader
from stormledger.streaming.replay import replay_files
from stormledger.streaming.sinks import BatchLog, for_each_batch

_COUNT_COLUMNS = ("data_lines", "loaded_rows", "skipped_lines", "rows_without_id")


def ingested_record_log(warehouse: Warehouse) -> BatchLog:
    """Return the log of typed records ingested so far, each with its source file name."""
    return BatchLog(
        warehouse, "ingested_registrations", build_schema(("file_name", *RAW_COLUMNS))
    )


def ingest_ledger(warehouse: Warehouse) -> BatchLog:
    """Return the audit log with one row per ingested file: counts of data lines, loaded rows and skipped lines."""
    return BatchLog(
        warehouse, "ingest_ledger", build_schema(("file_name", *_COUNT_COLUMNS))
    )


def ingest_exports(
    inbox: str, warehouse: Warehouse, batch_bytes: int = BATCH_BYTES
) -> DataStreamWriter:
    """Ingest each new file under `inbox` exactly once, with the same lenient parsing as the load stage."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch_df).filter(col("line_no") > 1)
        records = parse_valid_records(lines, SCHEMAS["registrations"], "file_name")
        stored_records = ingested_record_log(warehouse).add(records, batch_id)
        row_flags = union_all(
            [
                batch_df.select("file_name", lit(True).alias("is_line")),
                stored_records.select("file_name", isnull("id").alias("lacks_id")),
            ]
        )
        data_lines = count("is_line") - 1
        loaded_rows = count("lacks_id")
        file_counts = row_flags.groupBy("file_name").agg(
            data_lines.alias("data_lines"),
            loaded_rows.alias("loaded_rows"),
            (data_lines - loaded_rows).alias("skipped_lines"),
            count_if("lacks_id").alias("rows_without_id"),
        )
        ingest_ledger(warehouse).add(file_counts.coalesce(1), batch_id)

    line_stream = scan_lines(batched_stream_reader(warehouse.spark, batch_bytes), inbox)
    return for_each_batch(
        line_stream, warehouse, "ingest_exports", process_batch, "append"
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived exports through `ingest_exports`, and return the ledger by archived file name."""
    warehouse = Warehouse.scratch(spark)
    lines = read_table(spark, data_dir, "registration_lines")
    replay_files(ingest_exports, lines, warehouse)
    by_file = with_archived_names(ingest_ledger(warehouse).read(), lines).groupBy(
        "file_name"
    )
    return by_file.agg(*(F.sum(column).alias(column) for column in _COUNT_COLUMNS))
