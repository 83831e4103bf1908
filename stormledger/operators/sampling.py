"""Deterministic samples and splits of an exact size.

Each row gets a seeded 64-bit hash of its key, and the rows with the lowest hashes are selected, so the result
doesn't depend on row order, partitioning or retries. The hash threshold is found by counting hashes bucketed by
their leading bits; the rows themselves are never sorted or shuffled, and the sample is a plain filter. With many
strata, the same thresholds are found by ranking the hashes and are kept in a DataFrame.

Rows with the same key are selected together, so sizes are exact when the key is unique.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from stormledger.functions.numeric import flag, integer_divide
from stormledger.operators.encoding import map_to_literals
from stormledger.operators.joins import join_lookup
from stormledger.operators.ordering import with_row_number
from stormledger.operators.sizing import materialize

StratumSizes = Mapping[Hashable, int]

# With up to this many strata, counts are collected to the driver and thresholds are inlined in the filter.
FEW_STRATA = 100

# Each pass extends the prefix of the 64-bit hash by this many bits; the shifts drop the remaining low bits.
_BITS_PER_PASS = 12
_PASS_BIT_SHIFTS = (52, 40, 28, 16, 4, 0)

_BOUND_COLUMNS = ("_size", "_quota", "_bound")


@dataclass(frozen=True)
class Split:
    """Rows labelled with their `subset`, plus 'train' row counts per stratum (None above `FEW_STRATA` strata)."""

    rows: DataFrame
    train_sizes: StratumSizes | None


@dataclass(frozen=True)
class _SampleThresholds:
    wins: Column
    sizes: StratumSizes
    quotas: StratumSizes


def sample_exact(
    df: DataFrame, key: str, size: int, seed: int, purpose: str = "sample"
) -> DataFrame:
    """Sample exactly `size` rows, or all rows if there are fewer.

    `purpose` salts the hash, so samples with different purposes are independent, even with the same seed.
    """

    def compute_quotas(sizes: StratumSizes) -> StratumSizes:
        return {stratum: min(size, row_count) for stratum, row_count in sizes.items()}

    return df.filter(
        _find_hash_thresholds(
            df, _sampling_hash(key, seed, purpose), None, compute_quotas
        ).wins
    )


def sample_stratified(
    df: DataFrame, key: str, stratum: str, share: Fraction, seed: int
) -> DataFrame:
    """Sample `share` of each stratum, rounded up. `weight` is the number of rows each sampled row represents."""

    def compute_quotas(sizes: StratumSizes) -> StratumSizes:
        return {
            value: math.ceil(share * row_count) for value, row_count in sizes.items()
        }

    key_hash = _sampling_hash(key, seed, "stratified sample")
    if (
        selection := _find_hash_thresholds(df, key_hash, stratum, compute_quotas)
    ) is None:
        quota = integer_divide(
            col("_size") * share.numerator + share.denominator - 1, share.denominator
        )
        with_thresholds_df = _with_hash_thresholds(
            df,
            key_hash,
            stratum,
            _stratum_sizes(df, stratum).withColumn("_quota", quota),
        )
        weight = col("_size") / col("_quota")
        return with_thresholds_df.filter(key_hash <= col("_bound")).select(
            *df.columns, weight.alias("weight")
        )
    weights = {
        value: selection.sizes[value] / quota
        for value, quota in selection.quotas.items()
        if quota
    }
    return df.filter(selection.wins).withColumn(
        "weight", map_to_literals(col(stratum), weights).cast("double")
    )


def split_train_test(
    df: DataFrame, key: str, test_share: Fraction, seed: int, stratum: str | None = None
) -> DataFrame:
    """Add a `subset` column: 'test' for `test_share` of the rows, rounded up, and 'train' for the rest.

    If `stratum` is given, test rows are allocated proportionally across its values.
    """
    return split_train_test_with_counts(df, key, test_share, seed, stratum).rows


def split_train_test_with_counts(
    df: DataFrame, key: str, test_share: Fraction, seed: int, stratum: str | None = None
) -> Split:
    """Split like `split_train_test`, also returning train sizes from the counts already collected."""
    key_hash = _sampling_hash(key, seed, "split")
    if (
        selection := _find_hash_thresholds(
            df, key_hash, stratum, partial(_test_quotas, test_share)
        )
    ) is None:
        with_thresholds_df = _with_hash_thresholds(
            df,
            key_hash,
            stratum,
            _apportion_table(_stratum_sizes(df, stratum), stratum, test_share),
        )
        return Split(
            with_thresholds_df.withColumn(
                "subset", _subset_label(key_hash <= col("_bound"))
            ).drop(*_BOUND_COLUMNS),
            None,
        )
    train_sizes = {
        value: size - selection.quotas[value] for value, size in selection.sizes.items()
    }
    return Split(df.withColumn("subset", _subset_label(selection.wins)), train_sizes)


def split_by_group(
    df: DataFrame, group_col: str, test_share: Fraction, seed: int
) -> DataFrame:
    """Split like `split_train_test`, but sample distinct `group_col` values so each group stays in one subset."""
    groups_df = materialize(df.select(group_col).distinct())
    selection = _find_hash_thresholds(
        groups_df,
        _sampling_hash(group_col, seed, "split"),
        None,
        partial(_test_quotas, test_share),
    )
    return df.withColumn("subset", _subset_label(selection.wins))


def assign_folds(df: DataFrame, key: str, num_folds: int, seed: int) -> DataFrame:
    """Add a `fold` column from 0 to `num_folds` - 1, each with equal probability."""
    return df.withColumn(
        "fold", pmod(_sampling_hash(key, seed, "folds"), lit(num_folds))
    )


def apportion(total_quota: int, sizes: StratumSizes) -> StratumSizes:
    """Allocate `total_quota` in proportion to `sizes` by the largest remainder method. Ties go to the smaller key."""
    total_size = sum(sizes.values())
    allocations = {
        key: divmod(total_quota * size, total_size) for key, size in sizes.items()
    }
    unallocated = total_quota - sum(
        base_quota for base_quota, _ in allocations.values()
    )
    ranked_keys = sorted(
        allocations, key=lambda key: (-allocations[key][1], key is not None, key)
    )
    return {
        key: allocations[key][0] + (position < unallocated)
        for position, key in enumerate(ranked_keys)
    }


def _sampling_hash(key: str, seed: int, purpose: str) -> Column:
    return xxhash64(lit(purpose), lit(seed), key)


def _subset_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def _test_quotas(test_share: Fraction, sizes: StratumSizes) -> StratumSizes:
    return apportion(math.ceil(test_share * sum(sizes.values())), sizes)


def _stratum_sizes(df: DataFrame, stratum: str) -> DataFrame:
    return materialize(df.groupBy(stratum).agg(count("*").alias("_size")))


def _apportion_table(sizes: DataFrame, stratum: str, share: Fraction) -> DataFrame:
    """Add each stratum's `_quota`, using the same allocation as `apportion`."""
    total_size = sizes.agg(F.sum("_size")).first()[0]
    total_quota = math.ceil(share * total_size)
    numerator = col("_size").cast("decimal(19, 0)") * total_quota
    allocations_df = sizes.withColumns(
        {
            "_quota": integer_divide(numerator, total_size),
            "_remainder": numerator % total_size,
        }
    )
    unallocated = total_quota - allocations_df.agg(F.sum("_quota")).first()[0]
    ranked_df = with_row_number(
        allocations_df, [], [desc("_remainder"), stratum], "_place"
    )
    return ranked_df.select(
        stratum,
        "_size",
        (col("_quota") + flag(col("_place") <= unallocated)).alias("_quota"),
    )


def _with_hash_thresholds(
    df: DataFrame, key_hash: Column, stratum: str, quotas_df: DataFrame
) -> DataFrame:
    """Add the stratum's `_size`, `_quota` and hash threshold `_bound`. All are null if the quota is zero."""
    ranked_df = with_row_number(
        df.select(stratum, key_hash.alias("_bound")), [stratum], ["_bound"], "_rank"
    )
    thresholds_df = join_lookup(
        ranked_df, quotas_df, [stratum], match_nulls=True
    ).filter(col("_rank") == col("_quota"))
    return join_lookup(
        df, thresholds_df.select(stratum, *_BOUND_COLUMNS), [stratum], match_nulls=True
    )


def _find_hash_thresholds(
    df: DataFrame,
    key_hash: Column,
    stratum: str | None,
    compute_quotas: Callable[[StratumSizes], StratumSizes],
) -> _SampleThresholds | None:
    """Find the hash threshold that fills each stratum's quota. Return None for more than `FEW_STRATA` strata.

    This is a radix select: each pass buckets the candidate hashes by twelve more bits, accepts whole buckets
    while they fit the quota, and narrows the candidates to the bucket that contains the threshold.
    """
    stratum_expr = col(stratum) if stratum else lit(0)
    hashes_df = df.select(stratum_expr.alias("stratum"), key_hash.alias("ticket"))
    bucket_counts = _count_hash_buckets(hashes_df, _PASS_BIT_SHIFTS[0])
    sizes = {value: sum(counts.values()) for value, counts in bucket_counts.items()}
    if len(sizes) > FEW_STRATA:
        return None
    quotas = compute_quotas(sizes)
    if any(not 0 <= quota <= sizes[value] for value, quota in quotas.items()):
        raise ValueError("A sample takes between none and all of the rows.")

    thresholds = {}
    remaining = {value: quota for value, quota in quotas.items() if quota}
    for shift, next_shift in zip(_PASS_BIT_SHIFTS, (*_PASS_BIT_SHIFTS[1:], None)):
        candidate_buckets = {}
        for value in remaining.keys() - thresholds.keys():
            bucket, remaining[value] = _find_threshold_bucket(
                bucket_counts[value], remaining[value]
            )
            if remaining[value] == bucket_counts[value][bucket] or next_shift is None:
                thresholds[value] = ((bucket + 1) << shift) - 1
            else:
                candidate_buckets[value] = bucket
        if not candidate_buckets:
            break
        hashes_df = hashes_df.filter(
            shiftright("ticket", shift)
            == map_to_literals(col("stratum"), candidate_buckets)
        )
        if any(
            bucket_counts[value][bucket] > 2**_BITS_PER_PASS
            for value, bucket in candidate_buckets.items()
        ):
            hashes_df = materialize(hashes_df)
        bucket_counts = _count_hash_buckets(hashes_df, next_shift)
    return _SampleThresholds(
        key_hash <= map_to_literals(stratum_expr, thresholds), sizes, quotas
    )


def _count_hash_buckets(
    hashes_df: DataFrame, shift: int
) -> dict[Hashable, dict[int, int]]:
    """Collect bucket counts per stratum: all of them for up to `FEW_STRATA` strata, or enough to detect more."""
    counts_df = hashes_df.groupBy("stratum", shiftright("ticket", shift)).count()
    bucket_counts = defaultdict(dict)
    for value, bucket, row_count in counts_df.take((FEW_STRATA << _BITS_PER_PASS) + 1):
        bucket_counts[value][bucket] = row_count
    return bucket_counts


def _find_threshold_bucket(counts: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the `rank`-th lowest hash and the number of hashes needed from that bucket."""
    for bucket in sorted(counts):
        if rank <= counts[bucket]:
            return bucket, rank
        rank -= counts[bucket]
    raise RuntimeError("The table changed while it was being sampled.")
