"""Near-duplicate detection with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

If two fingerprints differ in at most d bits and are split into b blocks, at least b - d blocks are equal. Fingerprints
are therefore joined on every combination of b - d blocks, and Hamming distance is checked only for the matched pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from stormledger.llm.batches import (
    balanced_slices,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    split_words,
    to_buffers,
)
from stormledger.operators.components import connected_components
from stormledger.operators.joins import join_lookup
from stormledger.operators.sizing import materialize, measure, repartition_evenly

FINGERPRINT_BITS = 64

_SLICE_BYTES = 2**20
_SAMPLES_PER_FULL_TILE = 32
_PAIRS_OF_A_SMALL_TILE = 2**13
_PAIRS_PER_BATCH = 2**20
_MAX_BUFFERED_EDGES = 2**20


def fingerprint(text: Column | str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Return the text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by spaces. A text with fewer than `shingle_words` words is
    a single shingle. A null text or one without words has the fingerprint 0.
    """
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words, seed),
        "long",
        text,
        _SLICE_BYTES,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, and `component_id` (the minimum id in its connected component).

    Fingerprints are linked if they differ in at most `max_distance` bits, so texts without words form one group.
    Duplicate rows are preserved. Rows with a null id are linked like any other, and a group of only such rows has a
    null `component_id`. Other columns are ignored, and empty input returns an empty result.
    """
    members_df = _assign_groups(
        docs, [col("doc_id")], shingle_words, max_distance, tile_size
    )
    duplicate_groups_df = _aggregate_duplicate_groups(
        members_df, F.min("doc_id").alias("least")
    )
    return join_lookup(members_df, duplicate_groups_df, ["group"]).select(
        "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by the text hash, and arbitrarily
    among rows with the same id and hash.
    """
    key_cols = [col("doc_id"), xxhash64("text").alias("digest")]
    join_keys = ["doc_id", "digest"]
    members_df = _assign_groups(docs, key_cols, shingle_words, max_distance, tile_size)
    members_df = members_df.withColumn("place", struct(isnull("doc_id"), *join_keys))
    duplicate_groups_df = _aggregate_duplicate_groups(
        members_df, F.min("place").alias("first")
    )
    duplicate_keys = measure(
        join_lookup(members_df, duplicate_groups_df, ["group"], "inner")
        .groupBy(*join_keys, (col("place") == col("first")).alias("one_stays"))
        .count()
        .filter(~col("one_stays") | (col("count") > 1))
        .drop("count")
    )
    keyed_df = docs.select(struct("*").alias("row"), *key_cols)
    flagged_df = join_lookup(
        keyed_df, duplicate_keys, join_keys, match_nulls=True, salted=False
    )
    deduped_df = flagged_df.filter(isnull("one_stays")).select("row")
    if not duplicate_keys.table.filter("one_stays").isEmpty():
        deduped_df = deduped_df.union(
            flagged_df.filter("one_stays")
            .groupBy(*join_keys)
            .agg(first("row"))
            .drop(*join_keys)
        )
    return deduped_df.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as all fingerprint pairs within `max_distance`.

    Values of `fingerprint` are deduplicated first. A bucket with more than about `tile_size` members is
    hash-partitioned, and each pair of parts is compared in its own task. Tasks return a spanning forest of the
    matching pairs rather than every pair.
    """
    distinct = measure(
        repartition_evenly(fingerprints.select("fingerprint").distinct(), "fingerprint")
    )
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_block_masks(max_distance, distinct.rows)
        )
    )
    bucketed_df = distinct.table.select(
        "fingerprint", explode(masks).alias("mask")
    ).select(
        "fingerprint",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
    )
    sized_df = join_lookup(
        bucketed_df, _find_skewed_buckets(bucketed_df, tile_size), ["bucket"]
    ).fillna({"parts": 1})
    parts_df = (
        repartition_evenly(
            sized_df.withColumn("part", pmod(xxhash64("fingerprint"), "parts")),
            "bucket",
            "part",
        )
        .groupBy("bucket", "part", "parts")
        .agg(collect_list("fingerprint").alias("members"))
        .filter((size("members") > 1) | (col("parts") > 1))
    )
    tile_keys = ["bucket", "low", "high"]
    left_df = parts_df.select(
        "bucket", "part", explode(sequence("part", col("parts") - 1)), "members"
    )
    right_df = parts_df.select(
        "bucket", explode(sequence(lit(0), "part")), "part", "members"
    )
    tiles_df = repartition_evenly(left_df.toDF(*tile_keys, "ones"), *tile_keys).join(
        repartition_evenly(right_df.toDF(*tile_keys, "others"), *tile_keys), tile_keys
    )
    return tiles_df.select("ones", "others").mapInArrow(
        lambda batches: _build_verified_edges(batches, max_distance),
        "one long, other long",
    )


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within `max_distance` match under at least one.

    More blocks produce more masks, but each is wider. The block count is the smallest that makes bucket collisions
    between unrelated fingerprints rare. It affects only the cost, not the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 4:
        raise ValueError(
            f"The distance must lie between 0 and {FINGERPRINT_BITS // 4 - 1} bits."
        )
    num_blocks = max_distance + 1
    while (
        2 ** (FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks)
        < num_fingerprints
    ):
        num_blocks += 1
    block_bits = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_bits, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_skewed_buckets(bucketed_df: DataFrame, tile_size: int) -> DataFrame:
    """Return buckets that need multiple `parts`. Sizes are estimated, as they only affect where a pair is compared."""
    sample_modulus = math.ceil(tile_size / _SAMPLES_PER_FULL_TILE)
    sample_df = bucketed_df.filter(
        pmod(F.hash("fingerprint"), lit(sample_modulus)) == 0
    )
    part_counts_df = sample_df.groupBy("bucket").agg(
        ceil(count("*") * sample_modulus / tile_size).alias("parts")
    )
    return part_counts_df.filter(col("parts") > 1)


def _assign_groups(
    docs: DataFrame,
    key_cols: list[Column],
    shingle_words: int,
    max_distance: int,
    tile_size: int,
) -> DataFrame:
    """Return the key columns, `fingerprint`, and `group` (the minimum fingerprint in its connected component)."""
    fingerprints_df = materialize(
        docs.select(*key_cols, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    components_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance, tile_size), "one", "other"
    )
    joined_df = join_lookup(
        fingerprints_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    return joined_df.withColumn("group", coalesce("root", "fingerprint")).drop("root")


def _aggregate_duplicate_groups(members_df: DataFrame, agg_expr: Column) -> DataFrame:
    return (
        members_df.groupBy("group")
        .agg(agg_expr, count("*").alias("rows"))
        .filter(col("rows") > 1)
        .drop("rows")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    words, text_offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = to_buffers(words)
    joined_bytes = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))

    word_counts = np.diff(text_offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_word = concat_ranges(text_offsets[:-1], shingle_counts)
    spans = zip(
        word_starts[first_word].tolist(),
        (word_starts[first_word + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(joined_bytes[start:end], seed) for start, end in spans], "<u8"
    )

    # Counting each text's byte values and then their bits takes 8 passes instead of 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int64)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = np.hstack(
        [
            np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _build_verified_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, num_edges = [], 0
    for pairs in _find_close_pairs(batches, max_distance):
        edge_buffer.append(_spanning_forest(pairs))
        num_edges += edge_buffer[-1].shape[1]
        if num_edges > _MAX_BUFFERED_EDGES:
            yield pa.record_batch(
                list(_spanning_forest(np.hstack(edge_buffer))), ["one", "other"]
            )
            edge_buffer, num_edges = [], 0
    if edge_buffer:
        yield pa.record_batch(
            list(_spanning_forest(np.hstack(edge_buffer))), ["one", "other"]
        )


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for left, right in _iter_candidate_pairs(batch):
            distance = np.bitwise_count((left ^ right).view(np.uint64))
            match_idx = np.nonzero((distance > 0) & (distance <= max_distance))
            yield np.stack(
                [side[match_idx] for side in np.broadcast_arrays(left, right)]
            )


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays that broadcast to candidate pairs: a column and a row per large tile, flat arrays for small ones."""
    heights, widths = (
        column.value_lengths().to_numpy().astype(np.int64) for column in tiles.columns
    )
    is_small = heights * widths <= _PAIRS_OF_A_SMALL_TILE
    for left, right in zip(*tiles.filter(~is_small).columns):
        yield left.values.to_numpy()[:, None], right.values.to_numpy()
    tiles, heights, widths = tiles.filter(is_small), heights[is_small], widths[is_small]
    for tile_slice in balanced_slices(
        lengths_to_offsets(heights * widths), _PAIRS_PER_BATCH
    ):
        left, right = (
            column[tile_slice].flatten().to_numpy() for column in tiles.columns
        )
        right_counts = np.repeat(widths[tile_slice], heights[tile_slice])
        right_starts = np.repeat(
            lengths_to_offsets(widths[tile_slice])[:-1], heights[tile_slice]
        )
        yield np.repeat(left, right_counts), right[
            concat_ranges(right_starts, right_counts)
        ]


def _spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N array of pairs to an edge from each non-root node to the minimum node in its component."""
    nodes, node_idx = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    edges = node_idx.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
    return np.stack([nodes[non_root_idx], nodes[roots[non_root_idx]]])
