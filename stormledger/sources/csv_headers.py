"""Handle schema drift across CSV files by resolving columns from each file's header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    explode,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from stormledger.functions import csv_fields
from stormledger.operators.joins import join_lookup
from stormledger.operators.sizing import collect_at_most, materialize
from stormledger.sources.csv_lines import first_lines, scan_lines
from stormledger.sources.files import require_path

MAX_COLUMNS = 20_000


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name`, raw `header` line and parsed column `names` of each file under `path`."""
    first_lines_df = first_lines(scan_lines(spark.read, require_path(spark, path)))
    return materialize(
        first_lines_df.toDF("file_name", "header").withColumn(
            "names", csv_fields.split_fields(col("header"))
        )
    )


def collect_column_names(headers: DataFrame) -> list[str]:
    """Collect the distinct non-empty column names in order of first occurrence, with files sorted by name."""
    names_df = headers.select(
        "file_name", posexplode("names").alias("position", "name")
    ).filter(col("name") != "")
    first_seen_df = names_df.groupBy("name").agg(
        F.min(struct("file_name", "position")).alias("place")
    )
    return [
        row.name
        for row in sorted(
            collect_at_most(first_seen_df, MAX_COLUMNS, "CSV columns"),
            key=lambda row: row.place,
        )
    ]


def header_faults(headers: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return files with a mismatched header, listing their `missing`, `unknown`, `repeated` and `displaced` columns."""
    names = col("names")
    expected_names = lit(list(expected))

    def is_displaced(name: Column, position: Column) -> Column:
        return ~array_position(names, name).isin(lit(0), position + 1)

    return headers.filter(names != expected_names).select(
        "file_name",
        array_except(expected_names, names).alias("missing"),
        array_except(names, expected_names).alias("unknown"),
        array_distinct(
            F.filter(names, lambda name, idx: array_position(names, name) <= idx)
        ).alias("repeated"),
        F.filter(expected_names, is_displaced).alias("displaced"),
    )


def align_lines_to_columns(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select and reorder the fields of each `line` to match `columns`, using the header of its `file_name`.

    Duplicate column names resolve to the leftmost field, and missing columns become empty fields. The line is set to
    null if it duplicates its header, has an unclosed quote, or has more fields than its header.
    """
    positions = transform(
        lit(list(columns)), lambda name: array_position("names", name).cast("int") - 1
    )
    layouts_df = headers.select(
        "file_name",
        "header",
        size("names").alias("width"),
        positions.alias("positions"),
    )
    line, fields = col("line"), col("fields")
    is_valid = (
        (line != col("header"))
        & ~csv_fields.has_unclosed_quote(line)
        & (size(fields) <= col("width"))
    )
    reordered_line = array_join(
        transform("positions", lambda position: get(fields, position)), ",", ""
    )
    # Wrap in explode so that downstream filters don't re-evaluate the expression for every reference to the line.
    aligned_line = explode(array(when(is_valid, reordered_line)))
    fields_df = join_lookup(lines, layouts_df, ["file_name"]).withColumn(
        "fields", csv_fields.split_raw_fields(line)
    )
    return fields_df.select("file_name", aligned_line.alias("line"))
