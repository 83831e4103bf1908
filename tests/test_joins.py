import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from stormledger.operators.joins import (
    JoinSide,
    aggregate_join,
    left_join_to_base,
    join_lookup,
    join_on_key,
    in_inner_join,
)
from stormledger.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.compare import assert_rows, physical_plan, to_sorted_rows
from tests.conftest import configured


def make_skewed_rows(seed, hot_key, count=150):
    """Generate (key, value) rows where about a third share `hot_key` and a few have a null key."""
    rng = random.Random(seed)
    keys = [hot_key, None, *map(str, range(40))]
    return [
        (rng.choices(keys, [21, 2] + [1] * 40)[0], rng.choice([None, 1, 2, 3]))
        for _ in range(count)
    ]


def test_duplicate_keys_fan_out_and_null_keys_never_match(table, any_size):
    a = make_skewed_rows(1, "7")
    b = make_skewed_rows(2, "7")
    c = make_skewed_rows(3, "8")
    joined_df = join_on_key(
        [
            table(f"id string, {name} long", *rows)
            for name, rows in zip("abc", (a, b, c))
        ],
        "id",
    )
    assert_rows(
        joined_df,
        [
            (i, x, y, z)
            for i, x in a
            for j, y in b
            for k, z in c
            if i is not None and i == j == k
        ],
    )


def test_aggregate_join_matches_join_then_aggregate(table, any_size):
    a, b, c = (
        table(f"id string, {name} long", *make_skewed_rows(seed, "7"))
        for seed, name in enumerate("abc")
    )
    sides = [
        JoinSide(a, by=["a"], sums={"x": col("a") * 2}),
        JoinSide(b, by=["b"]),
        JoinSide(c, sums={"y": col("c")}),
    ]
    expected_df = (
        a.join(b, "id")
        .join(c, "id")
        .groupBy("a", "b")
        .agg(F.count("*"), F.sum(col("a") * 2), F.sum("c"))
    )
    assert_rows(aggregate_join(sides, "id"), to_sorted_rows(expected_df))


def test_aggregate_join_counts_rows_without_materializing_join(spark):
    duplicates_df = spark.range(100_000).select(lit("same").alias("id"))
    assert_rows(aggregate_join([JoinSide(duplicates_df)] * 3, "id"), [(10**15,)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_native_join(table, any_size, how):
    df = table(
        "id string, a long",
        *make_skewed_rows(1, "7"),
        *make_skewed_rows(2, "unknown"),
        *make_skewed_rows(3, None),
    )
    lookup_df = table(
        "id string, b long", (None, -1), *((str(n), n) for n in range(1, 60, 2))
    )
    assert_rows(
        join_lookup(df, lookup_df, ["id"], how),
        to_sorted_rows(df.join(lookup_df, "id", how)),
    )


def test_null_safe_lookup_matches_hot_null_key(table, any_size):
    df = table("id string", *[(None,)] * 50, ("a",))
    lookup_df = table("id string, b long", (None, 1))
    assert_rows(
        join_lookup(df, lookup_df, ["id"], match_nulls=True),
        [(None, 1)] * 50 + [("a", None)],
    )


def test_duplicate_rows_from_one_partition_are_distributed_across_tasks(
    spark, as_if_huge
):
    df = spark.range(9000, numPartitions=1).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(9000).toDF("key")
    for joined_df in (
        join_on_key([lookup_df, df], "key"),
        join_lookup(df, lookup_df, ["key"]),
    ):
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.select(spark_partition_id()).collect()
        )
        assert partition_sizes.total() == 9000
        assert max(partition_sizes.values()) < 9000 / 4


@pytest.mark.parametrize("ids, rows_each", [(1, 200), (2000, 22)])
def test_high_fanout_keys_are_distributed_regardless_of_key_count(
    spark, as_if_huge, ids, rows_each
):
    hot_row_count = ids * rows_each
    df = spark.range(hot_row_count + 6000).selectExpr(
        f"if(id < {hot_row_count}, id % {ids}, id) AS key"
    )
    with configured(spark, {HOT_KEY_ROWS: "10000"}):
        key_partition_counts = (
            join_on_key([df] * 3, "key")
            .groupBy("key", spark_partition_id())
            .count()
            .collect()
        )
    partition_sizes = Counter()
    for _, partition_id, row_count in key_partition_counts:
        partition_sizes[partition_id] += row_count
    assert partition_sizes.total() == ids * rows_each**3 + 6000
    assert max(partition_sizes.values()) < 2 * partition_sizes.total() / 8
    assert (
        sum(
            partition_count > 1
            for partition_count in Counter(
                key for key, _, _ in key_partition_counts
            ).values()
        )
        > 0.8 * ids
    )


def test_inner_joins_can_be_derived_from_one_left_join_result(table):
    a, b, c = (
        table(f"id string, {name} long", *make_skewed_rows(seed, "7", 60))
        for seed, name in enumerate("abc")
    )
    joined_df = left_join_to_base(a, {"in_b": b, "in_c": c}, "id")
    assert_rows(
        joined_df.filter(in_inner_join(["in_b"], ["in_c"])).select("id", "a", "b"),
        to_sorted_rows(a.join(b, "id")),
    )
    fully_matched_df = joined_df.filter(in_inner_join(["in_b", "in_c"]))
    assert_rows(
        fully_matched_df.drop("in_b", "in_c"),
        to_sorted_rows(a.join(b, "id").join(c, "id")),
    )


def test_hot_key_partitioning_is_independent_of_row_order(table, as_if_huge):
    rows = [("hot", i) for i in range(100)]
    lookup_df = table("id string", ("hot",))
    forward_df, reversed_df = (
        join_on_key(
            [table("id string, n long", *ordered_rows).coalesce(1), lookup_df], "id"
        ).select("n", spark_partition_id())
        for ordered_rows in (rows, reversed(rows))
    )
    assert_rows(forward_df, to_sorted_rows(reversed_df))


def test_lookup_is_broadcast_only_within_size_threshold(spark, table):
    df = table("id long", (1,))
    with configured(
        spark, {BROADCAST_BYTES: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        small_join_df, large_join_df = (
            join_lookup(df, table("id long, text string", (1, "x" * n)), ["id"])
            for n in (900, 1100)
        )
        assert "BroadcastHashJoin" in physical_plan(small_join_df)
        assert "Broadcast" not in physical_plan(large_join_df)
