"""Load stage: ingest registration CSV exports into a typed raw table and profile it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, trim, when
from pyspark.sql.types import StructType

from stormledger.functions.csv_fields import rejection_reason
from stormledger.operators import profile
from stormledger.operators.reshape import create_literal_df, union_all
from stormledger.plans.quality.profiling import KEY_COLUMNS
from stormledger.plans.tables import RAW_COLUMNS, SCHEMAS, read_in_parallel, read_table
from stormledger.session import new_scratch_path, run_concurrently
from stormledger.sources.csv_export import read_csv
from stormledger.sources.csv_headers import (
    align_lines_to_columns,
    collect_column_names,
    header_faults,
    read_headers,
)
from stormledger.sources.csv_ingest import (
    parse_valid_records,
    schema_from_profile,
    profile_types,
    read_tolerant,
    rejected_lines,
    infer_dominant_types,
)
from stormledger.sources.csv_lines import read_record_lines, restore_files, scan_lines
from stormledger.sources.files import require_path
from stormledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_TABLE = "registrations"
BINDINGS = ("position", "name", "infer")

_MAX_LOGGED_FILES = 100
_SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def load_stage(
    csv_path: str, warehouse: Warehouse, binding: str = "position"
) -> DataFrame:
    """Overwrite the raw table with the valid lines under `csv_path`, write profiling reports, and return the table.

    `binding` controls how CSV fields map to columns:

    - 'position': map fields to the declared schema by position.
    - 'name': map fields to the declared schema by each file's header, and keep each row's `file_name`.
    - 'infer': use every column found in the headers, typed by the dominant type of its values.

    Headers that don't match the declared schema are reported in every mode.
    """
    if binding not in BINDINGS:
        raise ValueError(
            f"Unknown binding {binding!r}; choose from {', '.join(BINDINGS)}."
        )
    spark = warehouse.spark
    require_path(spark, csv_path)
    if binding == "position":
        load = partial(
            warehouse.build,
            RAW_TABLE,
            lambda: read_tolerant(spark, csv_path, SCHEMAS["registrations"]),
        )
        raw, headers = run_concurrently(
            spark, [load, lambda: read_headers(spark, csv_path)]
        )
    else:
        headers = read_headers(spark, csv_path)
        raw = _load_by_name(
            csv_path,
            headers,
            SCHEMAS["registrations"] if binding == "name" else None,
            warehouse,
        )
    shape, *_ = run_concurrently(
        spark,
        [
            lambda: warehouse.report("raw_shape", profile.table_shape(raw)).first(),
            lambda: report_distributions(raw, KEY_COLUMNS, warehouse),
            lambda: report_header_mismatches(headers, warehouse),
            lambda: warehouse.report(
                "raw_columns", profile.describe_schema(raw).coalesce(1)
            ),
            lambda: warehouse.report("raw_nulls", profile.null_audit(raw)),
            lambda: warehouse.report("raw_preview", profile.preview_rows(raw)),
        ],
    )
    if not shape.row_count:
        log.warning("no line under %s could be loaded", csv_path)
    return raw


def report_header_mismatches(headers: DataFrame, warehouse: Warehouse) -> None:
    """Write a report of headers that don't match the declared schema, logging up to `_MAX_LOGGED_FILES` files."""
    mismatches = warehouse.replace(
        "reports/header_faults", header_faults(headers, RAW_COLUMNS)
    )
    for row in mismatches.orderBy("file_name").take(_MAX_LOGGED_FILES):
        details = [
            f"{category}: {', '.join(row[category])}"
            for category in mismatches.columns[1:]
            if row[category]
        ]
        log.warning(
            "the header of %s doesn't fit (%s); see reports/header_faults",
            row.file_name,
            "; ".join(details),
        )


def report_distributions(
    df: DataFrame, columns: Sequence[str], warehouse: Warehouse
) -> None:
    """Report each column's most frequent values in a single scan. Columns that fail are skipped with a warning."""

    def compute_distributions(subset: Sequence[str]) -> list[DataFrame]:
        try:
            return [profile.value_distribution(df, subset)]
        except _SPARK_EXCEPTIONS as exc:
            if len(subset) > 1:
                return [
                    distribution
                    for column in subset
                    for distribution in compute_distributions([column])
                ]
            log.warning("left out the distribution of %s: %s", subset[0], exc)
            return []

    if distributions := compute_distributions(columns):
        warehouse.report("raw_distributions", union_all(distributions))


def quarantine_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the numbered `lines` that a load would reject, each with its rejection reason.

    Raises RuntimeError if the header, accepted and stored rejected line counts don't sum to the input line count.
    """
    schema = SCHEMAS["registrations"]
    is_record = col("line_no") > 1
    metadata_columns = [column for column in lines.columns if column != "line"]
    rejects = rejected_lines(lines.filter(is_record), schema).select(
        *metadata_columns, "reason", "bad_column", "line"
    )
    is_accepted = is_record & rejection_reason(col("line"), schema).isNull()
    line_counts = lines.agg(
        count("*"), count_if(~is_record), count(when(is_accepted, 1))
    )
    quarantined, (total, headers, accepted) = run_concurrently(
        warehouse.spark,
        [lambda: warehouse.replace("rejected_lines", rejects), line_counts.first],
    )
    rejected = quarantined.count()
    log.info(
        "%d CSV lines: %d headers, %d accepted, %d rejected",
        total,
        headers,
        accepted,
        rejected,
    )
    if headers + accepted + rejected != total:
        raise RuntimeError(
            f"Of {total} lines, {headers + accepted + rejected} are accounted for."
        )
    return quarantined


def restore_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived lines as CSV files in the shared scratch directory and return the output path."""
    return restore_files(
        read_table(spark, data_dir, "registration_lines"), new_scratch_path(spark)
    )


def load_raw_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load stage on the archived exports and return the stored raw table."""
    return load_stage(restore_csv_exports(spark, data_dir), Warehouse.scratch(spark))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each column in the exports, with the counts used to infer it."""
    return profile_types(spark, restore_csv_exports(spark, data_dir))


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exports with schema inference. A column with a malformed value stays a string, and the row is kept."""
    return read_tolerant(spark, restore_csv_exports(spark, data_dir))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived line that the load rejects, with its source location and rejection reason."""
    return quarantine_lines(
        read_table(spark, data_dir, "registration_lines"), Warehouse.scratch(spark)
    )


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the locations table to CSV and read it back. Its city names are the hardest strings to round-trip."""
    locations = read_in_parallel(spark, data_dir, "locations")
    return read_csv(
        spark,
        Warehouse.scratch(spark).export_csv("locations", locations).path,
        locations.schema,
    )


def _load_by_name(
    csv_path: str,
    headers: DataFrame,
    declared_schema: StructType | None,
    warehouse: Warehouse,
) -> DataFrame:
    """Load the raw table by header name, inferring the schema if none is declared.

    Raises RuntimeError if the header, loaded and skipped line counts don't sum to the input line count.
    """
    spark, line = warehouse.spark, col("line")
    column_names = (
        declared_schema.names if declared_schema else collect_column_names(headers)
    )
    if not column_names:
        raise ValueError(f"{csv_path} holds no CSV header to take the columns from.")
    lines = align_lines_to_columns(
        read_record_lines(spark, csv_path), headers, column_names
    )
    schema = declared_schema or schema_from_profile(
        infer_dominant_types(lines, column_names)
    )
    records = parse_valid_records(
        lines.filter(line.isNotNull()),
        schema,
        *(["file_name"] if declared_schema else []),
    )

    has_text = trim(line) != ""
    input_counts = scan_lines(spark.read, csv_path).agg(
        count("*"),
        count_if(~has_text),
        count_distinct(when(has_text, col("file_name"))),
    )
    rejects = lines.filter(line.isNull() | rejection_reason(line, schema).isNotNull())
    raw, (total, blank_count, header_count), rejected_count = run_concurrently(
        spark,
        [
            lambda: warehouse.build(RAW_TABLE, lambda: records),
            input_counts.first,
            rejects.count,
        ],
    )
    counts = (header_count, raw.count(), blank_count + rejected_count)
    report_schema = "header_lines bigint, loaded_lines bigint, skipped_lines bigint"
    warehouse.report("raw_lines", create_literal_df(spark, [counts], report_schema))
    if sum(counts) != total:
        raise RuntimeError(f"Of {total} lines, {sum(counts)} are accounted for.")
    return raw
