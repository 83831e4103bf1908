"""Publish the entity tables and the feature matrix as CSV to the paths that downstream tools expect."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, length, lit

from stormledger.operators.reshape import union_all
from stormledger.operators.sizing import materialize
from stormledger.plans.tables import ENTITY_COLUMNS, SCHEMAS, read_tables
from stormledger.session import new_scratch_path, run_concurrently
from stormledger.sources.csv_export import read_csv
from stormledger.sources.files import Folder
from stormledger.sources.releases import Export, Release, export_path

PUBLISHED_TABLES = (*ENTITY_COLUMNS, "ml_features")


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: Folder
) -> dict[str, Export]:
    """Stage the tables concurrently, then publish them. No existing export is replaced until all are staged."""
    release = Release(output_dir)
    run_concurrently(
        spark, [partial(release.stage, name, df) for name, df in tables.items()]
    )
    return release.publish()


def audit_exports(spark: SparkSession, output_dir: Folder) -> DataFrame:
    """Read back each published table and return its row count, null field count and total string length."""

    def audit_table(name: str) -> DataFrame:
        df = read_csv(spark, (output_dir / export_path(name)).path, SCHEMAS[name])
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        return df.agg(
            lit(name).alias("table_name"),
            lit(export_path(name)).alias("export_path"),
            count("*").alias("row_count"),
            (count("*") * len(df.columns) - sum(map(count, df.columns))).alias(
                "empty_fields"
            ),
            coalesce(F.sum(length(concat_ws("", *string_columns))), lit(0)).alias(
                "text_length"
            ),
        )

    return union_all(map(audit_table, PUBLISHED_TABLES))


def publish_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted release, auditing the exports after each run.

    The first run publishes all rows, the next stops midway through a deduplicated release, and the last publishes it.
    """
    output_dir = Folder(spark, new_scratch_path(spark))
    tables = read_tables(spark, data_dir, *PUBLISHED_TABLES)
    deduplicated = {name: df.distinct() for name, df in tables.items()}
    runs = {
        "first": lambda: publish_tables(spark, tables, output_dir),
        "stopped": lambda: Release(output_dir).stage(
            "registrants", deduplicated["registrants"]
        ),
        "second": lambda: publish_tables(spark, deduplicated, output_dir),
    }
    audits = []
    for name, run in runs.items():
        run()
        audits.append(
            materialize(
                audit_exports(spark, output_dir).select(
                    lit(name).alias("run_name"), "*"
                )
            )
        )
    return union_all(audits)
