"""Check that every job with a reference SQL file returns the same result as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from stormledger import catalog
from stormledger.plans import get_reference_sql
from stormledger.plans.tables import SCHEMAS
from tests.compare import assert_same_table, physical_plan, run_sql
from tests.conftest import LARGE_SCALE_CONF, configured
from tests.invented import write_tables

JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if Path(inspect.getfile(job)).with_name(f"{name}.sql").exists()
}
NON_UTC_CONF = {"spark.sql.session.timeZone": "Pacific/Chatham"}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=["sample", "damaged", "empty"])
def outcomes(request, spark, data_dir, awkward_dir, tmp_path_factory):
    """Return the input directory and a (result, plan) future per selected job. Jobs run concurrently to save time."""
    input_dir, conf = {
        "sample": (data_dir, {}),
        "damaged": (awkward_dir, LARGE_SCALE_CONF | NON_UTC_CONF),
        "empty": (
            write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, [])),
            {},
        ),
    }[request.param]

    def run_job(name):
        result_df = JOBS[name](spark, input_dir)
        return result_df.toArrow(), physical_plan(result_df)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    with configured(spark, conf), ThreadPoolExecutor(max_workers=5) as pool:
        return input_dir, {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in job_names
        }


def test_every_sql_file_belongs_to_a_job():
    package_dirs = [Path(package.__file__).parent for package in catalog.PACKAGES]
    assert {
        path.stem for package_dir in package_dirs for path in package_dir.rglob("*.sql")
    } == set(JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, name):
    input_dir, futures = outcomes
    actual, plan = futures[name].result()
    assert_same_table(actual, run_sql(get_reference_sql(JOBS[name]), input_dir))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
