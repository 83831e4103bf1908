"""Helpers for comparing tables regardless of row order, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stormledger.plans.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first. Timestamps keep their time zone."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    assert_rows(actual, to_sorted_rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def pairwise_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    is_positive = np.asarray(labels) == 1
    values = np.asarray(scores)
    return float(
        (np.sign(values[is_positive, None] - values[~is_positive]) + 1).mean() / 2
    )


def _field_signature(field: pa.Field) -> tuple[str, str]:
    return (
        field.name,
        str(field.type).replace("large_", "").partition("[")[0].partition("<")[0],
    )


def _sort_key(row: tuple) -> tuple:
    exact = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    rounded = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return [value is not None for value in row], exact, rounded


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage started within the block."""

    def list_stages():
        context = spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        return context.statusStore().stageList(None, False, False, no_quantiles, None)

    previous_stages, stages = list_stages(), []
    last_stage_id = (
        previous_stages.head().stageId() if previous_stages.nonEmpty() else -1
    )
    yield stages
    newest_first = list_stages().iterator()
    while (
        newest_first.hasNext()
        and (stage := newest_first.next()).stageId() > last_stage_id
    ):
        stages.append(stage)
