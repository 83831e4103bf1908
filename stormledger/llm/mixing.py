"""Temperature sampling: flatten a corpus's source distribution and sample a token budget with those weights.

A source's weight is its share of all tokens raised to an exponent, then normalized. An exponent of 1 preserves the
original distribution, and 0 weights all sources equally.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from stormledger.operators.joins import join_aggregates, join_lookup
from stormledger.operators.ordering import with_running_totals
from stormledger.operators.sizing import SizedTable, materialize, measure

_BISECTION_STEPS = 50


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.98,
    max_epochs: float = 2.0,
    budget_share: float = 1.0,
    token_count: Column | None = None,
    block_tokens: int = 2**16,
    seed: int = 42,
) -> DataFrame:
    """Sample `budget_share` times the corpus's total tokens, using a temperature-scaled weight for each `source`.

    See `choose_exponent` for `target_entropy` and `max_epochs`. `token_count` defaults to the word count plus one.

    Each source's documents are hashed into blocks of about `block_tokens`, and the blocks are permuted every epoch.
    The source is sampled in that order until its budget is met, to within half a document, so no document repeats
    until its whole source has been sampled. Only counts are shuffled, provided the sampling plans can be broadcast.

    Returns one row per sample: the input row as the struct `document`, its `source`, `tokens`, `epoch` and `block`,
    the source's `weight`, the `exponent`, and a `position` from 0 to about 1. Sorting by position interleaves the
    blocks so that any contiguous range of the output approximates the source weights.

    Null is treated as its own source. Rows with the same `doc_id` and `text` (null-safe) are counted separately but
    sampled together. A null or empty text counts as one token, and long texts are never truncated. Rows in the same
    block share a position. Other columns pass through inside `document`, and empty input yields an empty result.
    """
    if not (0 <= target_entropy <= 1 and 0 < budget_share <= max_epochs):
        raise ValueError(
            "The entropy must lie between 0 and 1, and the budget between 0 and `max_epochs`."
        )
    if token_count is None:
        token_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+")) + 1
    hashed_df = docs.select(
        struct("*").alias("document"),
        "source",
        greatest(token_count.cast("long"), lit(1)).alias("tokens"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    doc_sizes_df = materialize(hashed_df.drop("document"))
    budgets = measure(
        _compute_source_budgets(
            doc_sizes_df, target_entropy, max_epochs, budget_share, block_tokens
        )
    )
    plans_df = join_aggregates(
        budgets.table,
        _compute_partial_epoch_cutoffs(doc_sizes_df, budgets, seed),
        ["source"],
    )

    is_before_cutoff = struct(
        _turn(col("full_epochs"), seed).alias("turn"), "draw"
    ) < col("cut")
    num_copies = col("full_epochs") + coalesce(is_before_cutoff, lit(False)).cast("int")
    sampled_df = join_lookup(hashed_df, plans_df, ["source"], match_nulls=True).select(
        "*", posexplode(array_repeat(lit(True), num_copies)).alias("epoch", "used")
    )
    position = (col("epoch") + _turn(col("epoch"), seed) / 2.0**64 + 0.5) / col(
        "epochs"
    )
    mixed_df = sampled_df.withColumns({"block": _block_id(), "position": position})
    return mixed_df.select(
        "document",
        "source",
        "tokens",
        "epoch",
        "block",
        "weight",
        "exponent",
        "position",
    )


def choose_exponent(
    sizes: np.ndarray,
    source_counts: np.ndarray,
    target_entropy: float,
    max_epochs: float,
    budget_share: float,
) -> float:
    """Choose the sampling exponent for a corpus in which `source_counts[i]` sources have `sizes[i]` tokens each.

    Returns the largest exponent up to 1 whose weights reach `target_entropy` times the entropy of uniform weights.
    If that would sample a source for more than `max_epochs` epochs, returns the smallest exponent within that limit.
    """
    if source_counts.sum() < 2:
        return 1.0
    shares = sizes / (sizes @ source_counts)

    def weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def meets_entropy_target(exponent: float) -> bool:
        return -(
            weights(exponent) * np.log(weights(exponent))
        ) @ source_counts >= target_entropy * math.log(source_counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return (budget_share * weights(exponent) / shares).max() <= max_epochs

    return max(
        _bisect_boundary(meets_entropy_target, 0.0, 1.0),
        _bisect_boundary(is_within_epoch_limit, 1.0, 0.0),
    )


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Bisect for the point closest to `end` that satisfies `predicate`, assuming it is true at `start`."""
    if predicate(end):
        return end
    for _ in range(_BISECTION_STEPS):
        midpoint = (start + end) / 2
        start, end = (midpoint, end) if predicate(midpoint) else (start, midpoint)
    return start


def _compute_source_budgets(
    doc_sizes_df: DataFrame,
    target_entropy: float,
    max_epochs: float,
    budget_share: float,
    block_tokens: int,
) -> DataFrame:
    source_totals_df = materialize(
        doc_sizes_df.groupBy("source").agg(F.sum("tokens").alias("size"))
    )
    # Safe to collect: n tokens yield fewer than sqrt(2n) distinct sizes, regardless of the number of sources.
    size_histogram = source_totals_df.groupBy("size").count().toArrow().sort_by("size")
    sizes, source_counts = (
        column.to_numpy().astype(float) for column in size_histogram.columns
    )
    exponent = choose_exponent(
        sizes, source_counts, target_entropy, max_epochs, budget_share
    )

    weight = F.pow("size", lit(exponent)) / float(sizes**exponent @ source_counts)
    budget = F.round(weight * budget_share * float(sizes @ source_counts)).cast("long")
    return source_totals_df.select(
        "source",
        weight.alias("weight"),
        lit(exponent).alias("exponent"),
        (budget / col("size")).alias("epochs"),
        floor(budget / col("size")).cast("int").alias("full_epochs"),
        (budget % col("size")).alias("remainder"),
        ceil(col("size") / block_tokens).alias("blocks"),
    )


def _compute_partial_epoch_cutoffs(
    doc_sizes_df: DataFrame, budgets: SizedTable, seed: int
) -> DataFrame:
    """Compute `cut` for each source with a partial epoch: that epoch's exclusive upper bound on (`turn`, `draw`)."""
    candidates_df = (
        join_lookup(doc_sizes_df, budgets, ["source"], match_nulls=True)
        .filter(col("remainder") > 0)
        .select(
            "source",
            "remainder",
            _turn(col("full_epochs"), seed).alias("turn"),
            "draw",
            "tokens",
        )
    )
    blocks_df = candidates_df.groupBy("source", "remainder", "turn").agg(
        F.sum("tokens").alias("tokens")
    )
    remaining_budget = col("remainder") - (col("spent") - col("tokens"))
    cutoff_blocks_df = (
        with_running_totals(blocks_df, ["source"], ["turn"], {"spent": "tokens"})
        .filter((remaining_budget > 0) & (remaining_budget <= col("tokens")))
        .select("source", "turn", remaining_budget.alias("left"))
    )
    # This window processes only one block per source.
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("draw")
    )
    exceeds_budget = cumulative_tokens - col("tokens") / 2 > col("left")
    return (
        join_lookup(
            candidates_df,
            cutoff_blocks_df,
            ["source", "turn"],
            "inner",
            match_nulls=True,
        )
        .groupBy("source", "turn", "left", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("first_out", when(exceeds_budget, col("draw")).otherwise(2**63 - 1))
        .groupBy("source")
        .agg(
            struct(F.min("turn").alias("turn"), F.min("first_out").alias("draw")).alias(
                "cut"
            )
        )
    )


def _block_id() -> Column:
    return pmod("draw", "blocks")


def _turn(epoch: Column, seed: int) -> Column:
    """Return the sort key that permutes a source's blocks for the given epoch."""
    return xxhash64(lit(seed), "source", epoch, _block_id())
