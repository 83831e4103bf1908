"""CSV ingestion that tolerates malformed records, with schema inference over the full dataset."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, posexplode, size, when
from pyspark.sql.types import DataType, StructField, StructType

from stormledger.functions import csv_fields
from stormledger.functions.text import is_full_match
from stormledger.operators.reshape import create_literal_df, union_all
from stormledger.operators.sizing import collect_at_most
from stormledger.sources.csv_headers import MAX_COLUMNS, read_headers
from stormledger.sources.csv_lines import read_record_lines, scan_lines

# A type is dominant when more than this fraction of a column's non-empty values match it.
MIN_TYPE_MATCH_RATIO = Fraction(9, 10)

_EXPORT_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z"


def read_tolerant(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the CSV files under `path`, dropping malformed lines and padding short ones with nulls.

    Fields are matched to `schema` by position. If no schema is given, it is inferred from all values, and duplicate
    header lines are dropped even if they would parse as valid records.
    """
    lines = read_record_lines(spark, path)
    if schema is None:
        headers = read_headers(spark, path)
        schema = schema_from_profile(_profile_files(spark, path, headers))
        lines = lines.filter(col("line") != _first_header(headers)[0])
    return parse_valid_records(lines, schema)


def parse_valid_records(
    lines: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Parse each `line` that conforms to `schema`, returning `passthrough_cols` followed by the typed columns."""
    line = col("line")
    return (
        lines.filter(csv_fields.rejection_reason(line, schema).isNull())
        .select(
            *passthrough_cols, csv_fields.parse_record(line, schema).alias("_record")
        )
        .select(*passthrough_cols, "_record.*")
    )


def rejected_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the rows that `parse_valid_records` drops, with the `reason` and, for invalid values, the `bad_column`."""
    line = col("line")
    return (
        lines.withColumn("reason", csv_fields.rejection_reason(line, schema))
        .filter(isnotnull("reason"))
        .withColumn(
            "bad_column",
            when(
                col("reason") == "bad_value",
                csv_fields.first_invalid_column(line, schema),
            ),
        )
    )


def schema_from_profile(profile: DataFrame) -> StructType:
    """Build a schema from the output of `profile_types` or `infer_dominant_types`."""
    columns = collect_at_most(profile, MAX_COLUMNS, "CSV columns")
    if not columns:
        raise ValueError("There is no CSV header to take the columns from.")
    sorted_columns = sorted(columns, key=lambda column: column.ordinal)
    return StructType(
        [
            StructField(c.column_name, DataType.fromDDL(c.column_type))
            for c in sorted_columns
        ]
    )


def profile_types(spark: SparkSession, path: str) -> DataFrame:
    """Count each column's values by matching type, and infer the narrowest type that fits all of them.

    Columns that are empty or contain a value with a leading zero (e.g. a ZIP code) remain strings. Column names
    come from the header of the first file in name order.
    """
    return _profile_files(spark, path, read_headers(spark, path))


def infer_dominant_types(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile the `columns` in each `line` like `profile_types`, but tolerate a few invalid values per column."""
    return _profile_lines(lines.withColumn("weight", lit(1)), columns, _dominant_type())


def _first_header(headers: DataFrame) -> tuple[str | None, list[str]]:
    header, columns = headers.agg(
        min_by("header", "file_name"), min_by("names", "file_name")
    ).first()
    return header, columns or []


def _profile_files(spark: SparkSession, path: str, headers: DataFrame) -> DataFrame:
    """Profile all lines, cancelling out each file's header with a weight of -1 to avoid computing line numbers."""
    header, columns = _first_header(headers)
    all_lines_df = scan_lines(spark.read, path).select("line", lit(1).alias("weight"))
    weighted_df = union_all(
        [
            all_lines_df,
            headers.select(col("header").alias("line"), lit(-1).alias("weight")),
        ]
    )
    line = col("line")
    records_df = weighted_df.filter(
        (line != lit(header)) & ~csv_fields.has_unclosed_quote(line)
    )
    return _profile_lines(records_df, columns, _narrowest_type())


def _profile_lines(
    lines: DataFrame, columns: Sequence[str], column_type: Column
) -> DataFrame:
    text = col("text")
    fields = when(size("fields") <= len(columns), col("fields"))
    value_types_df = (
        lines.select("weight", csv_fields.split_fields(col("line")).alias("fields"))
        .select("weight", posexplode(fields).alias("position", "text"))
        .filter(text != "")
        .select(
            "weight",
            "position",
            _infer_value_type(text).alias("type"),
            _has_leading_zero(text).alias("padded"),
        )
    )
    count_conditions = {
        "filled_values": lit(True),
        "integer_values": col("type") == "bigint",
        "number_values": col("type").isin("bigint", "double"),
        "timestamp_values": col("type") == "timestamp",
        "leading_zero_values": col("padded"),
    }
    counts_df = value_types_df.groupBy((col("position") + 1).alias("ordinal")).agg(
        *(
            F.sum(when(condition, col("weight"))).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    return (
        create_literal_df(
            lines.sparkSession,
            enumerate(columns, 1),
            "ordinal bigint, column_name string",
        )
        .join(counts_df, "ordinal", "left")
        .fillna(0)
        .select(
            "ordinal",
            "column_name",
            column_type.alias("column_type"),
            *count_conditions,
        )
    )


def _infer_value_type(text: Column) -> Column:
    """Infer a value's narrowest type, or null for plain strings. The most common values, 0/1 flags, skip the regexes."""
    return (
        when(
            text.isin("0", "1") | csv_fields.is_valid_for_type(text, "bigint"), "bigint"
        )
        .when(is_full_match(text, csv_fields.VALUE_PATTERNS["double"]), "double")
        .when(
            is_full_match(text, _EXPORT_TIMESTAMP_PATTERN)
            & csv_fields.is_valid_for_type(text, "timestamp"),
            "timestamp",
        )
    )


def _has_leading_zero(text: Column) -> Column:
    """Check for a leading 0 followed by a digit. In code-point order, such strings fall in the range ['00', '0:')."""
    return (text >= "00") & (text < "0:")


def _narrowest_type() -> Column:
    non_empty_count = col("filled_values")
    return (
        when((non_empty_count == 0) | (col("leading_zero_values") > 0), "string")
        .when(col("integer_values") == non_empty_count, "bigint")
        .when(col("number_values") == non_empty_count, "double")
        .when(col("timestamp_values") == non_empty_count, "timestamp")
        .otherwise("string")
    )


def _dominant_type() -> Column:
    def is_dominant(count_col: str) -> Column:
        return (
            col(count_col) * MIN_TYPE_MATCH_RATIO.denominator
            > col("filled_values") * MIN_TYPE_MATCH_RATIO.numerator
        )

    is_numeric = is_dominant("number_values") & (col("leading_zero_values") == 0)
    return (
        when(is_numeric & (col("integer_values") == col("number_values")), "bigint")
        .when(is_numeric, "double")
        .when(is_dominant("timestamp_values"), "timestamp")
        .otherwise("string")
    )
