"""Exact substring deduplication across a corpus using sharded suffix arrays (Lee et al., 2022).

A suffix array over the whole corpus won't fit on one machine, so windows of `min_bytes` are sharded by content.
A window's *anchor* is its minimizer: the minimum hash of its shorter substrings (Roberts et al., 2004). Identical
windows share an anchor, and adjacent windows usually do too, so each text splits into *segments*: runs of windows
with the same anchor.

1. Count the anchors. Drop segments with a unique anchor, since they can't contain a duplicate.
2. Deduplicate the remaining segments and shard them by anchor, keeping each segment's copy count.
3. Find the duplicate windows in each shard using its suffix array and longest common prefix (LCP) array.
4. Reprocess the segments of skewed anchors that would overflow a shard, such as a line shared by many documents,
   using longer anchors. The final anchor is the whole window, so no further splitting is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    inline,
    isnotnull,
    lit,
    md5,
    octet_length,
    pmod,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from stormledger.llm.batches import (
    lengths_to_offsets,
    find_run_starts,
    slice_text_batches,
    to_buffers,
)
from stormledger.llm.suffix_array import (
    eight_byte_words,
    compute_permuted_lcp,
    build_suffix_array,
)
from stormledger.operators.joins import join_lookup
from stormledger.operators.sizing import materialize, measure, repartition_evenly
from stormledger.session import shuffle_partitions

_WINDOWS_PER_CHUNK = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Segments(NamedTuple):
    """Parallel arrays of each segment's row, first window offset, window count, anchor, and anchor occurrence count."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte of UTF-8 text covered by a substring of `min_bytes` that occurs more than once in the corpus.

    All occurrences are removed, within or across documents, including overlapping ones. Returns `doc_id`, `n_bytes`,
    the maximal removed `spans` (`start` and exclusive `end`), and the remaining text as `kept` for each row. `kept` is
    binary because a span may end inside a multi-byte character.

    Null text is treated as empty. Duplicate rows count as duplicate text and are all returned. IDs are passed through
    and may be null. Other columns are ignored, and empty input returns an empty result. Identical texts and segments
    are matched by 128-bit digests; all other matches are verified byte for byte.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long.")
    text_bytes = coalesce("text", lit("")).cast("binary")
    # The texts are joined twice. With the same columns and a non-nullable join key, both joins reuse one shuffle.
    key = coalesce(unhex(md5(text_bytes)), lit(b""))
    texts = docs.select("doc_id", key.alias("key"), text_bytes.alias("text"))
    anchor_lengths = sorted(
        {max(1, min_bytes // 3), max(1, 4 * min_bytes // 5), min_bytes}
    )
    with_copies = texts.withColumn("copies", lit(1).cast("long"))
    spans = _merge_spans(
        _find_duplicate_windows(with_copies, min_bytes, anchor_lengths, shard_bytes),
        min_bytes,
    )
    deduplicated_text = arrow_udf(_remove_spans, "binary")(
        when(isnotnull("spans"), col("text")), "spans"
    )
    return _join_skewed_lookup(texts, spans, "key", "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(deduplicated_text, "text").alias("kept"),
    )


def find_duplicates_in_shard(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the bytes that start a duplicate window, given concatenated texts and their copy counts."""
    lengths = np.diff(offsets)
    in_bounds = np.arange(len(data)) + width <= np.repeat(offsets[1:], lengths)
    weights = np.repeat(np.minimum(copies, 2).astype(np.int8), lengths) * in_bounds
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(data, suffix_array) < width)[suffix_array]
    )
    occurrences = np.add.reduceat(weights[suffix_array], group_starts, dtype=np.int32)
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffix_array] = np.repeat(
        occurrences > 1, np.diff(group_starts, append=len(data))
    )
    return is_duplicate & in_bounds


def _find_duplicate_windows(
    texts: DataFrame, width: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return runs of duplicate windows as `key`, `first` and `windows`, given rows of `key`, `text` and `copies`."""
    locations = materialize(_locate_shared_anchors(texts, width, anchor_lengths[0]))
    segments = materialize(_deduplicate_segments(locations, width))
    segment_bytes = segments.agg(F.sum("length")).first()[0] or 0
    shards = max(
        math.ceil(segment_bytes / shard_bytes), shuffle_partitions(texts.sparkSession)
    )

    anchor_sizes = segments.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    if (
        len(anchor_lengths) > 1
        and (
            skewed_anchors := measure(anchor_sizes.filter(col("bytes") > shard_bytes))
        ).rows
    ):
        regular_segments, skewed_segments = (
            _read_segments(
                texts, join_lookup(segments, skewed_anchors, ["anchor"], how)
            )
            for how in ("left_anti", "left_semi")
        )
        skewed_segments = materialize(
            repartition_evenly(skewed_segments.drop("anchor"), "key").distinct()
        )
        duplicates = _search_shards(regular_segments, width, shards)
        duplicates = duplicates.unionByName(
            _find_duplicate_windows(
                skewed_segments, width, anchor_lengths[1:], shard_bytes
            )
        )
    else:
        duplicates = _search_shards(_read_segments(texts, segments), width, shards)

    runs = collect_set(struct(col("first").alias("offset"), "windows")).alias("runs")
    runs_by_segment = duplicates.groupBy(col("key").alias("segment")).agg(runs)
    return (
        _join_skewed_lookup(
            locations.select("segment", "key", "first"), runs_by_segment, "segment"
        )
        .select("key", "first", inline("runs"))
        .select("key", (col("first") + col("offset")).alias("first"), "windows")
    )


def _join_skewed_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table that grows with the corpus, letting adaptive query execution (AQE) split skewed partitions.

    AQE only handles skew if both sides come directly from a shuffle. Rewriting the join key with a no-op concat makes
    Spark discard the partitioning from the lookup's aggregation and shuffle it again.
    """
    return rows.join(
        lookup.withColumn(key, concat(key, lit(b""))).hint("shuffle_hash"), key, how
    )


def _locate_shared_anchors(
    texts: DataFrame, width: int, anchor_length: int
) -> DataFrame:
    """Return the location and content digest (`segment`) of each segment whose anchor occurs more than once."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            segments = _split_segments(*to_buffers(batch["text"]), width, anchor_length)
            occurrences = segments.sightings * batch["copies"].to_numpy()[segments.row]
            yield pa.record_batch({"anchor": segments.anchor, "sightings": occurrences})

    def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            data, offsets = to_buffers(batch["text"])
            segments = _split_segments(data, offsets, width, anchor_length)
            segment_texts = _slice_bytes(
                data,
                offsets[segments.row] + segments.first,
                segments.windows + width - 1,
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(segments.row),
                    "copies": batch["copies"].take(segments.row),
                    "first": segments.first.astype(np.int32),
                    "windows": segments.windows.astype(np.int32),
                    "anchor": segments.anchor,
                    "segment": pa.array(
                        map(xxhash.xxh3_128_digest, segment_texts), pa.binary()
                    ),
                }
            )

    anchor_counts = texts.select("text", "copies").mapInArrow(
        count_anchors, "anchor long, sightings long"
    )
    shared_anchors = (
        anchor_counts.groupBy("anchor")
        .agg(F.sum("sightings").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    locations = texts.mapInArrow(
        locate_segments,
        "key binary, copies long, first int, windows int, anchor long, segment binary",
    )
    return join_lookup(locations, shared_anchors, ["anchor"], "left_semi", salted=False)


def _deduplicate_segments(locations: DataFrame, width: int) -> DataFrame:
    """Return one row per `segment` with its `anchor`, byte `length`, total `copies`, and first location (`place`)."""
    return locations.groupBy(
        "segment", "anchor", (col("windows") + width - 1).alias("length")
    ).agg(F.min(struct("key", "first")).alias("place"), F.sum("copies").alias("copies"))


def _read_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract each segment as `key`, `anchor`, `copies` and `text`, once per task that reads a copy of its source."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_keys: set[bytes] = set()
        for batch in slice_text_batches(batches):
            row_by_key = {
                key: row
                for row, key in enumerate(batch["key"].to_pylist())
                if key not in seen_keys
            }
            seen_keys.update(row_by_key)
            batch = batch.take(pa.array(row_by_key.values(), pa.int64()))
            data, offsets = to_buffers(batch["text"])
            segment, anchor, copies, first, length = batch["wanted"].flatten().flatten()
            starts = (
                np.repeat(offsets[:-1], batch["wanted"].value_lengths().to_numpy())
                + first.to_numpy()
            )
            text = pa.array(_slice_bytes(data, starts, length.to_numpy()), pa.binary())
            yield pa.record_batch(
                {"key": segment, "anchor": anchor, "copies": copies, "text": text}
            )

    segments_by_text = segments.groupBy("place.key").agg(
        collect_list(
            struct("segment", "anchor", "copies", "place.first", "length")
        ).alias("wanted")
    )
    source_texts = _join_skewed_lookup(texts.drop("copies"), segments_by_text, "key")
    return source_texts.mapInArrow(
        extract_segments, "key binary, anchor long, copies long, text binary"
    )


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    content = data.tobytes()
    return (
        content[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )


def _search_shards(segments: DataFrame, width: int, shards: int) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.group_by(["key", "copies", "text"], use_threads=False).aggregate(
            []
        )
        data, offsets = to_buffers(shard["text"].combine_chunks())
        starts = np.flatnonzero(
            find_duplicates_in_shard(data, offsets, shard["copies"].to_numpy(), width)
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        runs = find_run_starts(rows, starts - np.arange(len(starts)))
        first, window_counts = np.array(
            [starts[runs] - offsets[rows[runs]], np.diff(runs, append=len(starts))],
            np.int32,
        )
        return pa.table(
            {
                "key": shard["key"].take(rows[runs]),
                "first": first,
                "windows": window_counts,
            }
        )

    sharded = segments.withColumn("shard", pmod(xxhash64("anchor"), lit(shards))).drop(
        "anchor"
    )
    return (
        repartition_evenly(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, "key binary, first int, windows int")
    )


def _merge_spans(runs: DataFrame, width: int) -> DataFrame:
    """Merge window runs into sorted, maximal `spans` per `key`. A text's length bounds its number of distinct runs."""
    intervals = runs.select(
        "key", "first", col("first") + col("windows") + width - 1
    ).toDF("key", "start", "end")
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    after_gap = col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.distinct()
        .withColumn("after_gap", after_gap)
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(bound for span in text_spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    cleaned = [
        text_spans and remove_from_text(text.as_py(), text_spans)
        for text, text_spans in zip(texts, spans.to_pylist())
    ]
    return pa.array(cleaned, pa.binary())


def _split_segments(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_length: int
) -> _Segments:
    """Split concatenated texts into runs of windows that share an anchor, each with fewer than `2 * width` windows."""
    chunk_starts = range(0, len(data) - width + 1, _WINDOWS_PER_CHUNK)
    if not chunk_starts:
        return _Segments(*np.zeros((5, 0), np.int64))
    changes, positions, anchors = np.hstack(
        [
            _find_anchor_changes(data, start, width, anchor_length)
            for start in chunk_starts
        ]
    )

    # Also split at the start of each text and where windows begin to cross into the next text.
    limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    split_points = np.sort(
        np.concatenate([changes[find_run_starts(positions)], offsets, limits])
    )
    split_points = split_points[find_run_starts(split_points)]
    starts = split_points[:-1]
    window_counts = np.diff(split_points)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts < limits[rows]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    rows = rows[in_bounds]
    anchors = anchors[np.searchsorted(changes, starts, side="right") - 1]
    relative_starts = starts - offsets[rows]

    # In periodic text the same anchor recurs every few bytes. Merge its occurrences into segments of bounded length.
    runs = find_run_starts(rows, anchors, relative_starts // width)
    bounds = np.append(runs, len(starts))
    return _Segments(
        rows[runs],
        relative_starts[runs],
        np.diff(lengths_to_offsets(window_counts)[bounds]),
        anchors[runs],
        np.diff(bounds),
    )


def _find_anchor_changes(
    data: np.ndarray, start: int, width: int, anchor_length: int
) -> np.ndarray:
    """Return the anchor changes in a chunk of windows as three rows: window offset, anchor position, anchor hash."""
    chunk = data[start : start + _WINDOWS_PER_CHUNK + width - 1]
    prefix_length = min(8, anchor_length)
    words = eight_byte_words(chunk)[: len(chunk) - prefix_length + 1] & np.uint64(
        256**prefix_length - 1
    )
    hashes = (
        _rolling_reduce(
            _combine_hashes(words, np.uint64(1)),
            prefix_length,
            anchor_length,
            _combine_hashes,
        )
        * _HASH_MULTIPLIER
    )

    # Pack the position into the low bits so the minimum hash carries its location and ties resolve to the leftmost.
    position_mask = np.uint64(2 ** (_WINDOWS_PER_CHUNK + width).bit_length() - 1)
    packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _rolling_reduce(packed, 1, width - anchor_length + 1, np.minimum)
    changes = find_run_starts(minimizers)
    positions = (minimizers[changes] & position_mask).astype(np.int64)
    return np.stack(
        [start + changes, start + positions, hashes[positions].view(np.int64)]
    )


def _rolling_reduce(
    values: np.ndarray,
    current_width: int,
    width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend rolling aggregates over `current_width` items to `width` items by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
