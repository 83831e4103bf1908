import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from stormledger.operators.histogram import density_histogram
from stormledger.operators.medians import group_medians
from stormledger.operators.ordering import (
    latest_per_key,
    with_row_number,
    with_running_totals,
    top_k,
    with_totals,
)
from stormledger.session import SINGLE_TASK_BYTES
from tests.compare import assert_rows, physical_plan
from tests.conftest import configured

_RNG = random.Random(3)
ROWS = [
    (
        _RNG.choices(["hot", None, "a", "b", "c"], [70, 15, 10, 4, 1])[0],
        _RNG.randint(-20, 20),
        key,
    )
    for key in range(600)
]


@pytest.fixture
def scores(table):
    return table("area string, score long, key long", *ROWS)


def ranked_groups():
    groups = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: (-row[1], row[2])):
        groups[row[0]].append(row)
    return groups


def score_desc_order():
    return [desc("score"), "key"]


def test_rows_are_numbered_within_groups(scores, any_size):
    expected = [
        (*row, rank)
        for rows in ranked_groups().values()
        for rank, row in enumerate(rows, 1)
    ]
    assert_rows(
        with_row_number(scores, ["area"], score_desc_order(), "place"), expected
    )


def test_row_numbering_distributes_skewed_group_across_tasks(scores, spark):
    conf = {
        SINGLE_TASK_BYTES: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        numbered_rows = (
            with_row_number(scores, ["area"], score_desc_order(), "place")
            .select(spark_partition_id(), "place")
            .collect()
        )
    assert (
        max(Counter(partition_id for partition_id, _ in numbered_rows).values())
        < len(ROWS) / 4
    )


def test_running_and_group_totals(scores, any_size):
    expected = [
        (*row, running_total, len(rows))
        for rows in ranked_groups().values()
        for row, running_total in zip(rows, accumulate(score for _, score, _ in rows))
    ]
    assert_rows(
        with_running_totals(
            scores, ["area"], score_desc_order(), {"so_far": "score"}, {"size": 1}
        ),
        expected,
    )


def test_group_and_grand_totals(scores, any_size):
    group_sizes = Counter(area for area, _, _ in ROWS)
    result_df = with_totals(
        with_totals(scores, ["area"], {"size": 1}), [], {"everyone": 1}
    )
    assert_rows(result_df, [(*row, group_sizes[row[0]], len(ROWS)) for row in ROWS])


@pytest.mark.parametrize("limit_for_early_cut", ["1000", "2"])
def test_top_k_per_group(spark, scores, as_if_huge, limit_for_early_cut):
    expected = [
        (*row, rank)
        for rows in ranked_groups().values()
        for rank, row in enumerate(rows[:9], 1)
    ]
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": limit_for_early_cut}
    ):
        assert_rows(top_k(scores, ["area"], score_desc_order(), 9, "place"), expected)


def test_top_k_applies_partial_limit_before_shuffle(scores):
    assert "row_number(), 9, Partial" in physical_plan(
        top_k(scores, ["area"], score_desc_order(), 9, "place")
    )


def test_medians_are_exact(table, any_size):
    groups = {
        area: [score for _, score, _ in rows] for area, rows in ranked_groups().items()
    }
    groups |= {
        "even": [1, 2, 3, 4],
        "halves": [1, 1, 9, 9],
        "one": [5],
        "vast": [2**63 - 1, 2**63 - 3],
    }
    rows = [
        (area, score) for area, values in groups.items() for score in [*values, None]
    ]
    result_df = group_medians(
        table("area string, score long", *rows, ("none", None)), ["area"], "score"
    )
    assert_rows(
        result_df,
        [
            (area, len(values), float(statistics.median(values)))
            for area, values in groups.items()
        ],
    )


def test_latest_per_key_keeps_entire_row_and_treats_null_timestamp_as_oldest(table):
    events = [
        ("a", None, 9, "x"),
        ("a", 5, 1, "y"),
        ("a", 5, 2, None),
        ("a", 5, 2, None),
        ("b", None, 3, "z"),
    ]
    result_df = latest_per_key(
        table("id string, at long, no long, answer string", *events),
        ["id"],
        ["at", "no"],
    )
    assert_rows(result_df, [("a", 5, 2, None), ("b", None, 3, "z")])


def test_histogram_includes_last_bin_upper_edge_and_pads_single_value_range(
    table, any_size
):
    counts_df = table(
        "label long, x double, n long",
        *((0, float(x), 1) for x in range(5)),
        (None, 7.0, 4)
    )
    assert_rows(
        density_histogram(counts_df, "label", "x", 2),
        [
            (0, 0, 0.0, 2.0, 2, 0.2),
            (0, 1, 2.0, 4.0, 3, 0.3),
            (None, 0, 6.5, 7.0, 0, 0.0),
            (None, 1, 7.0, 7.5, 4, 2.0),
        ],
    )
