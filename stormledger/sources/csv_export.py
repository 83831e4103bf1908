"""CSV export for downstream tools, formatted so that values survive a round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stormledger.functions.csv_fields import QUOTING
from stormledger.sources.files import require_path

_CSV_WRITE_OPTIONS = {
    **QUOTING,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Values may contain line breaks, so the files are not splittable. Cap each file at a size one task can read.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to a new directory, with a header in every file. Nulls are written as empty fields."""
    df.write.options(**_CSV_WRITE_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. Empty strings are read as null, and malformed records raise an error."""
    reader = spark.read.schema(schema).options(
        **_CSV_WRITE_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(require_path(spark, path))
