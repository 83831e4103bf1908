"""Convert between CSV files and DataFrames of raw lines. Records never span lines, so all files are splittable.

Lines end with LF or CRLF. A standalone carriage return is treated as data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    greatest,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from stormledger.functions.numeric import integer_divide
from stormledger.operators.joins import join_lookup
from stormledger.operators.ordering import with_row_number
from stormledger.operators.sizing import materialize
from stormledger.sources.files import require_path

LINES_PER_FILE = 200_000

_FOLDER_NAME_FORMAT = "x%012d"


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank lines after each file's header as `file_name` and `line`, in a single pass.

    Uses Spark's CSV reader because it can skip each file's header. The separator and quote are set to values
    that cannot occur within a line, so the remaining lines are returned unparsed.
    """
    options = {
        "header": True,
        "lineSep": "\n",
        "sep": "\r\n\r",
        "quote": "\n",
        "recursiveFileLookup": True,
    }
    lines = (
        spark.read.schema("line string")
        .options(**options)
        .csv(require_path(spark, path))
    )
    return lines.select(
        col("_metadata.file_path").alias("file_name"),
        _strip_carriage_return(col("line")),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under `path` with line numbers. Checkpointing keeps splits stable if the cluster scales down."""
    return number_lines(materialize(scan_lines(spark.read, require_path(spark, path))))


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read every `line` under `path`, with its `file_name` and the offset of its input split as `split_start`."""
    return (
        reader.option("recursiveFileLookup", True)
        .text(path, lineSep="\n")
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            _strip_carriage_return(col("value")),
        )
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file in the output of `scan_lines`."""
    indexed_df = lines.filter(col("split_start") == 0).withColumn(
        "place", monotonically_increasing_id()
    )
    return indexed_df.groupBy("file_name").agg(min_by("line", "place").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Convert `scan_lines` output to `file_name`, `line_no` (1-based per file) and `line` without shuffling the lines.

    Lines are numbered within each split, then offset by the line count of the file's preceding splits. This takes
    two passes over the same partitions, so `lines` must be a streaming micro-batch or a checkpointed DataFrame.
    """
    indexed_df = lines.withColumn("place", monotonically_increasing_id())
    split_keys = ["file_name", "split_start"]
    split_stats_df = indexed_df.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = split_stats_df.select(
        *split_keys, (last_line_no - col("last_place")).alias("shift")
    )
    line_no = col("place") + col("shift")
    return join_lookup(indexed_df, offsets_df, split_keys).select(
        "file_name", line_no.alias("line_no"), "line"
    )


def restore_files(
    lines: DataFrame,
    path: str,
    lines_per_file: int = LINES_PER_FILE,
    exports: range | None = None,
) -> str:
    """Write archived lines (`file_name`, `line_no`, `line`) as CSV files in a new directory, and return its path.

    Each archived file gets its own partition directory, numbered in file name order; `with_archived_names` recovers
    the original names. Large files are split into parts that each start with the header, so no single task has to
    write a whole file. `exports` selects files by their 1-based directory number.
    """
    part = integer_divide(greatest(col("line_no") - 2, lit(0)), lines_per_file)
    folders_df = _export_folders(lines)
    if exports is not None:
        folders_df = folders_df.filter(
            col("export").between(
                _FOLDER_NAME_FORMAT % exports.start,
                _FOLDER_NAME_FORMAT % (exports.stop - 1),
            )
        )
    export_lines_df = join_lookup(lines, folders_df, ["file_name"], "inner").withColumn(
        "part", part
    )
    file_header = F.max("line").over(Window.partitionBy("export"))
    headers = (
        export_lines_df.groupBy("export", "part")
        .agg(
            F.max(
                when((col("line_no") == 1) & (trim("line") != ""), col("line"))
            ).alias("line")
        )
        .withColumns({"line_no": lit(1), "line": coalesce(file_header, lit('""'))})
    )
    (
        headers.unionByName(
            export_lines_df.filter(col("line_no") > 1).select(*headers.columns)
        )
        .repartition("export", "part")
        .sortWithinPartitions("export", "part", "line_no")
        .select("export", "part", "line")
        .write.partitionBy("export", "part")
        .text(path, lineSep="\r\n")
    )
    return path


def with_archived_names(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Map each restored file path in `file_name` back to its original name in the archive `lines`."""
    keyed_df = df.withColumn(
        "export", regexp_extract("file_name", r"/export=(x\d+)/part=", 1)
    ).drop("file_name")
    return join_lookup(keyed_df, _export_folders(lines), ["export"]).select(*df.columns)


def _export_folders(lines: DataFrame) -> DataFrame:
    numbered_df = with_row_number(
        lines.select("file_name").distinct(), [], ["file_name"], "export"
    )
    return numbered_df.withColumn(
        "export", format_string(_FOLDER_NAME_FORMAT, "export")
    )


def _strip_carriage_return(line: Column) -> Column:
    return (
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line")
    )
