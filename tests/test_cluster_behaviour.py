"""Test cluster behaviour: column pruning, predicate pushdown, parallelism and recovery from executor loss."""

import random
import re

import pytest

from stormledger import catalog
from stormledger.plans.tables import read_in_parallel
from tests.compare import assert_rows, physical_plan, to_sorted_rows
from tests.invented import write_rows


@pytest.mark.parametrize(
    "name, columns, pushed_filter",
    [
        ("repair_rate_by_state", [2, 2], "IsNotNull(id)"),
        ("repair_rate_by_tenure", [3, 2], "In(own_rent, [Owner,Renter])"),
        ("observed_income_by_label", [3, 2], "LessThan(gross_income,200000.0)"),
        ("approx_loss_quantiles", [4], "EqualTo(inspected,1)"),
        ("confusion_matrix", [2], "In(actual_repairs, [0,1])"),
    ],
)
def test_scan_prunes_columns_and_pushes_down_filters(
    spark, tiny_dir, name, columns, pushed_filter
):
    plan = physical_plan(catalog.discover_jobs()[name](spark, tiny_dir))
    assert [
        schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)
    ] == columns
    assert pushed_filter in plan


def test_repartitions_only_single_file_tables(spark, tmp_path):
    rows = [{"id": random.Random(seed).randbytes(500).hex()} for seed in range(4000)]
    write_rows(tmp_path / "lone" / "locations.parquet", "locations", rows)
    write_rows(
        tmp_path / "parts" / "locations.parquet" / "0.parquet", "locations", rows
    )
    file_df, dir_df = (
        read_in_parallel(spark, str(tmp_path / layout), "locations")
        for layout in ("lone", "parts")
    )
    assert "Exchange" in physical_plan(file_df) and "Exchange" not in physical_plan(
        dir_df
    )
    assert_rows(file_df, to_sorted_rows(dir_df))


@pytest.mark.parametrize(
    "name", ["geographic_concentration", "inspection_schedule", "threshold_curve"]
)
def test_results_are_unchanged_after_executor_loss(
    spark, awkward_dir, as_if_huge, name
):
    result_df = catalog.discover_jobs()[name](spark, awkward_dir)
    expected = to_sorted_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows(result_df, expected)
