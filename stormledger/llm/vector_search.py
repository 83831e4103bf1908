"""Exact nearest-neighbour search with coarse-to-fine pruning on segment statistics (Hwang, Han and Ahn, 2012).

When two vectors are split into equal-length segments, their squared distance is at least the segment length times the
sum of squared differences of the segment means and standard deviations. Shorter segments give a tighter bound. Since
`2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2`, this also gives an upper bound on the inner product.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from stormledger.operators.ordering import top_k
from stormledger.operators.sizing import materialize, repartition_evenly

METRICS = ("inner_product", "euclidean")

_COMPONENTS_PER_BLOCK = 2**21
_QUERIES_PER_BATCH = 512
_ROWS_PER_CHUNK = 128
_GATHER_BATCH_BYTES = 2**17
# Gathering one pair by index costs about as much as this many pairs in a matrix multiplication.
_GATHER_COST_FACTOR = 32
_NO_SCORE = np.iinfo(np.int64).min + 1
# Floating-point bounds are relaxed by this fraction of the squared norms, which far exceeds their rounding error.
_ROUNDING_TOLERANCE = 1e-9


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Return `floor(scale * x)` for each component, or null where it is null, non-finite or overflows 64 bits."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def find_nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    exclude_own_id: bool = True,
    segment_lengths: Sequence[int] = (16, 8, 4, 2),
    block_rows: int | None = None,
) -> DataFrame:
    """Return the top `k` rows per query as `query_id`, `rank`, `vec_id` and `score`. Ties go to the smaller id.

    Both inputs need a `vec_id` and an integer `vector`. The score is the exact inner product, or the negated squared
    distance for `euclidean`. Both inputs are partitioned into blocks of up to roughly `block_rows` rows, and a task
    holds one block of each at a time, so neither input has to fit in memory. By default a block's vectors take 16 MiB,
    regardless of dimension.

    A row is skipped if its id, its vector or any component is null, or if its norm is so large that scores could
    overflow 64 bits. Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are
    zero-padded. Other columns are ignored, and the result is empty if either input is empty.
    """
    if metric not in METRICS or k < 1 or not segment_lengths:
        raise ValueError(
            f"Give a metric out of {METRICS}, a positive k and at least one segment length."
        )
    euclidean = metric == "euclidean"
    valid_queries, valid_rows = (
        materialize(_filter_valid_vectors(df, 2.0**60 if euclidean else 9.2e18))
        for df in (queries, rows)
    )
    num_query_blocks, num_row_blocks = _choose_block_counts(
        valid_queries, valid_rows, block_rows
    )

    def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _search_tile(
            query_block, row_block, k, euclidean, exclude_own_id, segment_lengths
        )

    tile_keys = ("query_block", "row_block")
    left = repartition_evenly(
        _replicate_to_tiles(
            valid_queries, "query_block", num_query_blocks, "row_block", num_row_blocks
        ),
        *tile_keys,
    ).groupBy(*tile_keys)
    right = repartition_evenly(
        _replicate_to_tiles(
            valid_rows, "row_block", num_row_blocks, "query_block", num_query_blocks
        ),
        *tile_keys,
    ).groupBy(*tile_keys)
    candidates = left.cogroup(right).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    neighbours = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return neighbours.select("query_id", col("rank").cast("int"), "vec_id", "score")


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return per-segment means and standard deviations, scaled so their distances lower-bound the vector distances."""
    segments = vectors.reshape(len(vectors), vectors.shape[1] // length, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


def _filter_valid_vectors(df: DataFrame, max_squared_norm: float) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.where(isnotnull("vec_id") & (squared_norm < max_squared_norm))
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _choose_block_counts(
    queries: DataFrame, rows: DataFrame, block_rows: int | None
) -> tuple[int, int]:
    """Pick the fewest blocks that fit a task and use all cores: each side is shuffled once per block of the other."""
    counts, dims = zip(
        *(
            df.agg(F.count("*"), F.max(F.size("vector"))).first()
            for df in (queries, rows)
        )
    )
    block_rows = block_rows or math.ceil(
        _COMPONENTS_PER_BLOCK / max(dim or 1 for dim in dims)
    )
    num_query_blocks, num_row_blocks = (
        max(1, math.ceil(count / block_rows)) for count in counts
    )
    return num_query_blocks, max(
        num_row_blocks,
        rows.sparkSession.sparkContext.defaultParallelism // num_query_blocks,
    )


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Replicate rows to every block of the other side. Blocks are hashed by id so duplicate vectors cause no skew."""
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    other_block_ids = explode(sequence(lit(0), lit(num_other_blocks - 1)))
    return df.select(
        "*", block_id.alias(block_col), other_block_ids.alias(other_block_col)
    )


@dataclass(frozen=True)
class _VectorBlock:
    """Vectors sorted by id, with their squared norms and segment statistics at each resolution."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(
        cls, table: pa.Table, dim: int, segment_lengths: Sequence[int]
    ) -> _VectorBlock:
        table = table.sort_by("vec_id")
        list_array = table["vector"].combine_chunks()
        vectors = np.zeros((len(list_array), dim), np.int64)
        vectors[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = (
            list_array.flatten().to_numpy()
        )
        levels = [segment_statistics(vectors, length) for length in segment_lengths]
        norms = np.einsum("ij,ij->i", vectors, vectors)
        # No partial sum of an inner product exceeds the larger squared norm, so small vectors are exact in 32 bits.
        dtype = np.int32 if norms.max(initial=0) < 2**31 else np.int64
        return cls(
            table["vec_id"].to_numpy(), vectors.astype(dtype, copy=False), norms, levels
        )

    def __getitem__(self, index: slice | np.ndarray) -> _VectorBlock:
        return _VectorBlock(
            self.ids[index],
            self.vectors[index],
            self.norms[index],
            [level[index] for level in self.levels],
        )

    def parts(self, size: int) -> list[_VectorBlock]:
        return [self[start : start + size] for start in range(0, len(self.ids), size)]

    def first_copies(self, max_copies: int) -> _VectorBlock:
        """Keep at most `max_copies` of each distinct vector, preferring the smallest ids."""
        vector_bytes = pd.Series(
            [vector.tobytes() for vector in self.vectors], dtype=object
        )
        return self[
            vector_bytes.groupby(vector_bytes, sort=False).cumcount().to_numpy()
            < max_copies
        ]


def _search_tile(
    query_block: pa.Table,
    row_block: pa.Table,
    k: int,
    euclidean: bool,
    exclude_own_id: bool,
    segment_lengths: Sequence[int],
) -> pa.Table:
    vectors = pa.chunked_array(
        query_block["vector"].chunks + row_block["vector"].chunks, pa.list_(pa.int64())
    )
    max_dim = vectors.combine_chunks().value_lengths().to_numpy().max(initial=1)
    padded_dim = math.ceil(max_dim / math.lcm(*segment_lengths)) * math.lcm(
        *segment_lengths
    )
    queries = _VectorBlock.of(query_block, padded_dim, segment_lengths)
    rows = _VectorBlock.of(row_block, padded_dim, segment_lengths)
    # Duplicate vectors tie and the smaller id wins, so only the first k copies can rank, plus one for a self-match.
    row_chunks = rows.first_copies(k + 1).parts(_ROWS_PER_CHUNK)
    results = [
        _find_top_k(batch, row_chunks, k, euclidean, exclude_own_id)
        for batch in queries.parts(_QUERIES_PER_BATCH)
    ]
    return pa.table(
        list(np.hstack([np.zeros((3, 0), np.int64), *results])),
        ["query_id", "vec_id", "score"],
    )


def _find_top_k(
    queries: _VectorBlock,
    row_chunks: Sequence[_VectorBlock],
    k: int,
    euclidean: bool,
    exclude_own_id: bool,
) -> np.ndarray:
    """Return stacked query ids, row ids and scores. Ids are ascending, so a row must strictly beat the k-th score."""
    scores = np.full((len(queries.ids), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    for chunk in row_chunks:
        query_idx, row_idx = _find_candidate_pairs(
            queries, chunk, scores[:, -1], euclidean
        )
        exact_scores = _gather_inner_products(
            queries.vectors, query_idx, chunk.vectors, row_idx
        ).astype(np.int64)
        if euclidean:
            exact_scores = (
                2 * exact_scores - queries.norms[query_idx] - chunk.norms[row_idx]
            )
        is_better = exact_scores > scores[query_idx, -1]
        if exclude_own_id:
            is_better &= queries.ids[query_idx] != chunk.ids[row_idx]

        improved_idx = np.unique(query_idx[is_better])
        merged_query_idx = np.append(np.repeat(improved_idx, k), query_idx[is_better])
        merged_scores = np.append(scores[improved_idx], exact_scores[is_better])
        merged_ids = np.append(ids[improved_idx], chunk.ids[row_idx[is_better]])
        order = np.lexsort((-merged_scores, merged_query_idx))
        top_idx = order[
            np.searchsorted(merged_query_idx[order], improved_idx)[:, None]
            + np.arange(k)
        ]
        scores[improved_idx], ids[improved_idx] = (
            merged_scores[top_idx],
            merged_ids[top_idx],
        )

    query_idx, rank_idx = np.nonzero(scores > _NO_SCORE)
    return np.stack(
        [queries.ids[query_idx], ids[query_idx, rank_idx], scores[query_idx, rank_idx]]
    )


def _find_candidate_pairs(
    queries: _VectorBlock, rows: _VectorBlock, kth_scores: np.ndarray, euclidean: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the (query, row) pairs that are not pruned at any resolution.

    Segment statistics have the same norm as their vector, so the distance bound reduces to an inner product threshold.
    """
    score_weight, norm_weight = (
        (0.5, 0.5 - _ROUNDING_TOLERANCE) if euclidean else (1.0, -_ROUNDING_TOLERANCE)
    )
    thresholds = np.add.outer(
        score_weight * kth_scores + norm_weight * queries.norms,
        norm_weight * rows.norms,
    )
    levels = list(zip(queries.levels, rows.levels))
    is_candidate = np.ones(thresholds.shape, bool)
    while (
        levels
        and np.count_nonzero(is_candidate) * _GATHER_COST_FACTOR > is_candidate.size
    ):
        query_level, row_level = levels.pop(0)
        is_candidate &= query_level @ row_level.T >= thresholds
    query_idx, row_idx = np.divmod(np.flatnonzero(is_candidate), len(rows.ids))
    for query_level, row_level in levels:
        keep_mask = (
            _gather_inner_products(query_level, query_idx, row_level, row_idx)
            >= thresholds[query_idx, row_idx]
        )
        query_idx = query_idx[keep_mask]
        row_idx = row_idx[keep_mask]
    return query_idx, row_idx


def _gather_inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner products of `left[left_idx]` and `right[right_idx]` in batches that fit in the CPU cache."""
    products = np.empty(len(left_idx), np.result_type(left, right))
    batch_size = math.ceil(_GATHER_BATCH_BYTES / (left.shape[1] * products.itemsize))
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        np.einsum(
            "ij,ij->i",
            left.take(left_idx[batch], 0),
            right.take(right_idx[batch], 0),
            out=products[batch],
        )
    return products
