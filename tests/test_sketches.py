"""Check that each approximate aggregate stays within its stated error bound of the exact result."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from stormledger.plans.quality import profiling
from stormledger.plans.tables import STATE
from tests.compare import assert_rows, to_sorted_rows
from tests.invented import registrations, write_rows


def _rows():
    rng = random.Random(5)
    rows = registrations(40_000)
    for row in rows:
        row["damaged_city"] = (
            f"TOWN {int(rng.paretovariate(0.3))}" if rng.random() < 0.5 else row["id"]
        )
        row["damaged_zip_code"] = rng.choice(
            ["00901", "", None, str(rng.randrange(60))]
        )
        row["census_block_id"] = rng.randrange(30_000)
    edge_cases = [
        {"inspected": 1, "rpfvl": loss, "ppfvl": 1.0}
        for loss in (math.nan, math.inf, -1.0, 0.0)
    ]
    return [
        *rows,
        *rows[:500],
        *edge_cases,
        {"gross_income": 7},
        {STATE: "EE", "gross_income": -3},
    ]


ROWS = _rows()


def write_in_parts(folder, rows, num_parts):
    for part in range(num_parts):
        write_rows(
            folder / "registrations.parquet" / f"{part}.parquet",
            "registrations",
            rows[part::num_parts],
        )
    return str(folder)


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_in_parts(tmp_path_factory.mktemp("raw"), ROWS, 5)


def assert_within_rank_error(estimate, values, probability):
    values, tolerance = sorted(values), profiling.RANK_ERROR * len(values) + 1
    assert values[0] <= estimate <= values[-1]
    assert (
        bisect_left(values, estimate) - tolerance
        <= probability * len(values)
        <= bisect_right(values, estimate) + tolerance
    )


def test_approx_state_income_medians(spark, raw_dir):
    incomes = defaultdict(list)
    for row in ROWS:
        if (row.get("gross_income") or 0) > 0:
            incomes[row.get(STATE)].append(row["gross_income"])
    result = profiling.approx_state_income_medians(spark, raw_dir).collect()
    assert {row.state: row.income_rows for row in result} == {
        state: len(values) for state, values in incomes.items()
    }
    for row in result:
        assert_within_rank_error(row.approx_median, incomes[row.state], 0.5)


def test_approx_loss_quantiles(spark, raw_dir):
    losses = defaultdict(list)
    for row in ROWS:
        for measure in ("rpfvl", "ppfvl"):
            if row.get("inspected") == 1 and 0 < (row.get(measure) or 0) < math.inf:
                losses[row.get("disaster_number"), measure].append(row[measure])
    result = profiling.approx_loss_quantiles(spark, raw_dir).collect()
    assert {row[:4] for row in result} == {
        (*group, probability, len(losses[group]))
        for group in losses
        for probability in profiling.LOSS_QUANTILES
    }
    for row in result:
        assert_within_rank_error(row.estimate, losses[row[:2]], row.probability)


def test_approx_distinct_households(spark, raw_dir):
    groups = defaultdict(list)
    for row in ROWS:
        state = row.get(STATE)
        disaster = row.get("disaster_number")
        for group in (
            ("all", None, None),
            ("state", state, None),
            ("disaster", state, disaster),
        ):
            groups[group].append(row)
    result = profiling.approx_distinct_households(spark, raw_dir).collect()
    assert {row[:3]: row.row_count for row in result} == {
        group: len(rows) for group, rows in groups.items()
    }
    for row in result:
        for estimate, column in (
            (row.approx_households, "id"),
            (row.approx_blocks, "census_block_id"),
        ):
            assert estimate == pytest.approx(
                len({member.get(column) for member in groups[row[:3]]} - {None}),
                rel=0.05,
            )


def test_duplicate_rows_do_not_change_distinct_estimates(spark, raw_dir, tmp_path):
    original_df, duplicated_df = (
        profiling.approx_distinct_households(spark, folder).drop("row_count")
        for folder in (raw_dir, write_in_parts(tmp_path, ROWS + ROWS[::-2], 3))
    )
    assert_rows(duplicated_df, to_sorted_rows(original_df))


def test_approx_frequent_places(spark, raw_dir):
    result = profiling.approx_frequent_places(spark, raw_dir).collect()
    for column in ("damaged_city", "damaged_zip_code", "census_block_id"):
        counts = Counter(
            str(row[column]) for row in ROWS if row.get(column) is not None
        )
        non_null_count, reported = counts.total(), {
            row.value_text: row for row in result if row.column_name == column
        }
        assert {
            value for value, n in counts.items() if n >= 0.005 * non_null_count
        } <= set(reported)
        for value, row in reported.items():
            assert (
                row.non_null_rows == non_null_count
                and counts[value] >= 0.004 * non_null_count
            )
            assert abs(row.approx_count - counts[value]) <= 0.001 * non_null_count
