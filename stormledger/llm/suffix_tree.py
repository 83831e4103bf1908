"""Language model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is a unigram model of all training words with add-half smoothing. Below it, a context of one or more words
gets its own distribution only if that diverges enough from the distribution of its shorter suffix. Each word is
predicted from the longest retained context that matches its history.

Every level grows with the corpus, so it is stored as a DataFrame keyed by 64-bit hashes. Phrases (n-grams) are sharded
by their last two words, so a token and its context are shuffled to a single shard for both counting and scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    struct,
)

from stormledger.llm.batches import (
    split_words_with_end_token,
    lookup_word_indices,
    lengths_to_offsets,
    find_run_starts,
    slice_text_batches,
    sanitize_text,
)
from stormledger.operators.reshape import union_all
from stormledger.operators.sizing import (
    materialize,
    repartition_evenly,
    materialize_parquet,
)
from stormledger.session import new_scratch_path, shuffle_partitions
from stormledger.sources.files import Folder

_SLICE_BYTES = 8 * 2**20
_MAX_BUFFERED_WORDS = 2_000_000
_TOKENS_PER_SHARD = 1_000_000
# Number of most frequent words sent to every task; the rest are joined. Affects performance only.
_HOT_WORDS = 2**19
# Size of the Bloom filter used to skip lookups of phrases not in the tree. A saturated filter skips no lookups,
# but results stay correct.
_FILTER_BYTES = 2**24
_PADDING_ID = 0
# Sentinel in serialized blocks for any value that does not fit in three bytes.
_LARGE_VALUE_THRESHOLD = 2**24 - 1
_DISCOUNT = 0.75
_TEXT_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, log_counts double, lift double, rare array<string>"
)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree language model.

    `root` holds each `word` with its `count` and `weight`, and `hot` holds the rows of the most frequent words.
    `phrases` has one row per `shard`, whose `entries` list each phrase's `key` and `weight`. `filters` holds one Bloom
    filter of phrase keys per shard.

    The weights of all words and phrases in a text sum to its lift: its log10 probability under the full tree minus
    its log10 probability under the root.
    """

    root: DataFrame
    tokens: int
    distinct_words: int
    hot: pa.Table
    phrases: DataFrame
    filters: np.ndarray
    max_context: int

    @classmethod
    def fit(
        cls, docs: DataFrame, max_context: int = 3, min_count: int = 3
    ) -> SuffixTree:
        """Fit the tree on the `text` column.

        Each text is ASCII-lowercased and followed by an end token, so a null text counts as one token. Every phrase
        with at least `min_count` occurrences is considered, regardless of corpus size. Rows are not deduplicated. A
        tree fitted on empty input assigns probability 1 to every text.
        """
        texts = docs.select(sanitize_text())
        partial_counts = texts.mapInArrow(_count_words, "word string, count long")
        vocab = materialize_parquet(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_tokens, vocab_size = vocab.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()

        hot_words = _collect_hot_words(vocab)["word"].combine_chunks()
        n_shards = max(
            shuffle_partitions(docs.sparkSession),
            math.ceil(n_tokens / _TOKENS_PER_SHARD),
        )
        temp_dir = Folder(
            docs.sparkSession, new_scratch_path(docs.sparkSession)
        ).claim()
        ngrams = materialize_parquet(
            _find_frequent_phrases(texts, hot_words, max_context, min_count, n_shards),
            temp_dir,
        )

        def encode_words(words: pa.Array) -> pa.Array:
            return pa.array(_word_ids(words, lookup_word_indices(words, hot_words)))

        unigram_prob = (col("count") + 0.5) / _root_mass(n_tokens, vocab_size)
        unigrams = vocab.where(col("count") >= min_count).withColumn(
            "key", arrow_udf(encode_words, "long")("word")
        )
        level = materialize_parquet(
            unigrams.withColumn("chance", unigram_prob), temp_dir
        )
        root = vocab.withColumn("weight", lit(0.0))
        weight_dfs = [ngrams.limit(0).withColumn("weight", lit(0.0))]
        for length in range(2, max_context + 2):
            retained, level = _build_tree_level(
                ngrams.where(col("length") == length), level, n_tokens, temp_dir
            )
            backoffs = retained.withColumnRenamed("backoff", "weight")
            if length == 2:
                root = materialize_parquet(
                    vocab.join(
                        backoffs.select("word", "weight"), "word", "left"
                    ).fillna(0.0)
                )
            else:
                weight_dfs.append(backoffs)
            weight_dfs.append(
                level.where(isnotnull("gain")).withColumnRenamed("gain", "weight")
            )

        entries = union_all(df.select("shard", "key", "weight") for df in weight_dfs)
        by_shard = repartition_evenly(entries, "shard").groupBy("shard")
        phrases = materialize(
            by_shard.agg(collect_list(struct("key", "weight")).alias("entries"))
        )
        temp_dir.remove()
        filters = _build_bloom_filters(
            phrases, n_shards, max(min(_FILTER_BYTES, n_tokens) // n_shards, 1)
        )
        return cls(
            root,
            n_tokens,
            vocab_size,
            _collect_hot_words(root),
            phrases,
            filters,
            max_context,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

        `base_score` and `score` are log10 probabilities under the root and the full tree, respectively. A null or
        empty text is scored as a single end token, and long texts are not truncated. Duplicate rows and rows with a
        null id are preserved, other columns are ignored, and empty input gives an empty result.

        Only words that were rare in training are joined against the root table, which avoids join skew.
        """
        hot_vocab = self.hot
        filters = self.filters
        max_context = self.max_context
        # Sort so that slice boundaries and ids are deterministic across task retries.
        texts = docs.select(
            col("doc_id").cast("long"), sanitize_text()
        ).sortWithinPartitions("doc_id", "text")
        requests = texts.mapInArrow(
            lambda batches: _build_lookup_requests(
                batches, hot_vocab, max_context, filters
            ),
            "shard long, slice long, block binary, sums binary",
        )
        responses = (
            repartition_evenly(
                requests.unionByName(self.phrases, allowMissingColumns=True), "shard"
            )
            .sortWithinPartitions("shard", asc_nulls_first("slice"))
            .mapInArrow(_lookup_phrase_weights, "slice long, block binary, sums binary")
        )
        doc_sums = (
            repartition_evenly(responses, "slice")
            .sortWithinPartitions("slice")
            .mapInArrow(_add_lifts, _TEXT_SUMS_SCHEMA)
        )
        indexed_sums = materialize(
            doc_sums.withColumn("row", monotonically_increasing_id())
        )
        rare_word_stats = (
            indexed_sums.select("row", explode("rare").alias("word"))
            .join(self.root.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("known_rare"),
                F.sum(log10(2 * col("count") + 1)).alias("rare_gain"),
                F.sum("weight").alias("rare_lift"),
            )
        )
        log_root_mass = math.log10(_root_mass(self.tokens, self.distinct_words))
        base_score = (
            col("log_counts")
            + coalesce("rare_gain", lit(0.0))
            - col("n_tokens") * log_root_mass
        )
        return (
            indexed_sums.withColumn("rare", F.size("rare"))
            .join(rare_word_stats, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (col("n_tokens") - col("rare") + coalesce("known_rare", lit(0))).alias(
                    "n_known"
                ),
                base_score.alias("base_score"),
                (base_score + col("lift") + coalesce("rare_lift", lit(0.0))).alias(
                    "score"
                ),
            )
        )


def _root_mass(tokens: int, vocab_size: int) -> float:
    return tokens + 0.5 * (vocab_size + 1)


def _tokenize(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return split_words_with_end_token(pc.ascii_lower(batch["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        by_word = pa.Table.from_struct_array(pa.chunked_array(partial_counts)).group_by(
            "values", use_threads=False
        )
        return (
            by_word.aggregate([("counts", "sum")])
            .rename_columns(["word", "count"])
            .to_batches()
        )

    buffer = []
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        buffer.append(pc.value_counts(_tokenize(batch)[0]))
        if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _collect_hot_words(words: DataFrame) -> pa.Table:
    return words.orderBy(desc("count"), "word").limit(_HOT_WORDS).toArrow()


def _word_ids(words: pa.Array, hot_indices: np.ndarray) -> np.ndarray:
    """Map hot words to their 1-based rank, which serializes compactly, and all other words to their hash."""
    ids = hot_indices + 1
    rare = words.filter(hot_indices < 0).cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, rare.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    ids[hot_indices < 0] = hashes.view(np.int64)[rare.indices.to_numpy()]
    return ids


def _build_context_windows(
    ids: np.ndarray, offsets: np.ndarray, max_context: int
) -> np.ndarray:
    """Return a matrix whose row k holds the id of the word k positions before each token.

    The first word of a text has a single end token as its context, with padding before that.
    """
    positions = np.arange(len(ids)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.stack(
        [
            np.where(lag <= positions + 1, np.roll(ids, lag), _PADDING_ID)
            for lag in range(max_context + 1)
        ]
    )


def _ngram_keys(windows: np.ndarray) -> list[np.ndarray]:
    """Return the keys of each window's trailing unigram, bigram, and so on."""
    keys = list(windows[:1])
    for word_ids in windows[1:]:
        keys.append(pd.util.hash_array(keys[-1]).view(np.int64) + word_ids)
    return keys


def _serialize_block(rows: np.ndarray) -> bytes:
    """Serialize an int64 matrix, compressing small values by byte plane and large ones (e.g. hashes) separately."""
    is_large = (rows < 0) | (rows >= _LARGE_VALUE_THRESHOLD)
    small_bytes = (
        np.where(is_large, _LARGE_VALUE_THRESHOLD, rows)
        .astype("<u4")
        .ravel()
        .view(np.uint8)
    )
    parts = [small_bytes[0::4], small_bytes[1::4], small_bytes[2::4], rows[is_large]]
    frames = [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts]
    return b"".join(
        [np.array([*rows.shape, len(parts[-1])], np.int32).tobytes(), *frames]
    )


def _deserialize_block(block: bytes) -> np.ndarray:
    height, width, n_large = np.frombuffer(block, np.int32, 3).tolist()
    data = pa.decompress(block[12:], 3 * height * width + 8 * n_large, "zstd")
    low, middle, high = (
        np.frombuffer(data, np.uint8, 3 * height * width)
        .reshape(3, height, width)
        .astype(np.int32)
    )
    rows = (low | middle << 8 | high << 16).astype(np.int64)
    rows[rows == _LARGE_VALUE_THRESHOLD] = np.frombuffer(
        data, np.int64, n_large, 3 * height * width
    )
    return rows


def _assign_shards(windows: np.ndarray, n_shards: int) -> np.ndarray:
    return (pd.util.hash_array(_ngram_keys(windows[:2])[-1]) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )


def _serialize_by_shard(
    windows: np.ndarray, payload: np.ndarray, n_shards: int
) -> tuple[list[int], list[bytes]]:
    """Return the ids of the non-empty shards and a block of windows for each, with `payload` as the last row."""
    shard_ids = _assign_shards(windows, n_shards)
    order = np.argsort(shard_ids, kind="stable")
    starts = find_run_starts(shard_ids[order])
    groups = (order[start:stop] for start, stop in pairwise([*starts, len(order)]))
    return shard_ids[order[starts]].tolist(), [
        _serialize_block(np.vstack([windows.take(idx, 1), payload[idx]]))
        for idx in groups
    ]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    for batch in batches:
        yield from zip(*batch.columns)


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct key."""
    group_ids, unique_keys = pd.factorize(keys)
    idx = np.empty(len(unique_keys), np.int64)
    idx[group_ids] = np.arange(len(group_ids))
    return idx, np.bincount(group_ids, counts).astype(np.int64)


def _merge_windows(blocks: Iterable[bytes]) -> np.ndarray:
    """Concatenate the windows and counts of all blocks, aggregating duplicates whenever the buffer gets too large."""
    buffer = []
    size = 0
    capacity = 2 * _TOKENS_PER_SHARD
    for block in blocks:
        buffer.append(_deserialize_block(block))
        size += buffer[-1].shape[1]
        if size > capacity:
            merged = np.hstack(buffer)
            idx, counts = _sum_by_key(_ngram_keys(merged[:-1])[-1], merged[-1])
            buffer = [np.vstack([merged[:-1, idx], counts])]
            size = len(idx)
            capacity = max(capacity, 2 * len(idx))
    return np.hstack(buffer)


def _find_frequent_phrases(
    texts: DataFrame,
    hot_words: pa.Array,
    max_context: int,
    min_count: int,
    n_shards: int,
) -> DataFrame:
    """Return the phrases with at least `min_count` occurrences.

    `context` is the key of the phrase without its last word, and `suffix` is the key without its first word.
    """

    def shard_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            tokens, offsets = _tokenize(batch)
            windows = _build_context_windows(
                _word_ids(tokens, lookup_word_indices(tokens, hot_words)),
                offsets,
                max_context,
            )
            idx, counts = _sum_by_key(_ngram_keys(windows)[-1])
            # Cluster windows by their trailing words to improve compression.
            order = np.argsort(
                windows[0, idx] * _LARGE_VALUE_THRESHOLD
                + windows[min(max_context, 1), idx]
            )
            shard_ids, blocks = _serialize_by_shard(
                windows.take(idx[order], 1), counts[order], n_shards
            )
            yield pa.record_batch({"shard": shard_ids, "block": blocks})

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter(0)):
            merged = _merge_windows(block.as_py() for _, block in rows)
            for length, (suffixes, keys) in enumerate(
                pairwise(_ngram_keys(merged[:-1])), 2
            ):
                idx, counts = _sum_by_key(keys, merged[-1])
                is_frequent = (counts >= min_count) & (
                    merged[length - 1, idx] != _PADDING_ID
                )
                idx, counts = idx[is_frequent], counts[is_frequent]
                constants = [
                    np.full(len(idx), value) for value in (shard.as_py(), length)
                ]
                yield pa.record_batch(
                    [
                        *constants,
                        keys[idx],
                        _ngram_keys(merged[1:length, idx])[-1],
                        suffixes[idx],
                        counts,
                    ],
                    columns,
                )

    columns = ["shard", "length", "key", "context", "suffix", "count"]
    sharded = repartition_evenly(
        texts.mapInArrow(shard_windows, "shard long, block binary"), "shard"
    ).sortWithinPartitions("shard")
    return sharded.mapInArrow(
        count_phrases, ", ".join(f"{name} long" for name in columns)
    )


def _build_tree_level(
    phrases: DataFrame, parent_level: DataFrame, tokens: int, temp_dir: Folder
) -> tuple[DataFrame, DataFrame]:
    """Prune and smooth one level, returning the retained contexts and the phrases with their probability (`chance`).

    A context is retained if its count times its Kullback-Leibler divergence from its suffix exceeds the Bayesian
    information criterion (BIC) penalty for its phrases. Those phrases get discounted probabilities, and the other
    words share the remaining mass in proportion to the suffix's distribution. A pruned context inherits its suffix's
    distribution unchanged.

    A retained context adds its `backoff` to the suffix's log10 probability, and each of its phrases also adds a `gain`.
    """
    count, suffix_prob, context_count, n_successors = map(
        col, ("count", "inherited", "occurrences", "followers")
    )
    suffixes = parent_level.select(
        col("key").alias("suffix"), col("chance").alias("inherited")
    )
    phrases = materialize_parquet(
        phrases.join(suffixes.hint("shuffle_hash"), "suffix").drop("suffix", "length"),
        temp_dir,
    )
    context_stats = phrases.groupBy("context").agg(
        F.count("*").alias("followers"),
        F.sum(count).alias("own_count"),
        F.sum(suffix_prob).alias("own_mass"),
        F.sum(count * log(count / suffix_prob)).alias("own_fit"),
    )
    context_totals = parent_level.withColumnRenamed("count", "occurrences").drop(
        "chance", "gain"
    )

    residual_count = context_count - col("own_count")
    residual_mass = greatest(1 - col("own_mass"), lit(math.ulp(1.0)))
    divergence = col("own_fit") - col("own_count") * log(context_count)
    divergence += residual_count * log(
        greatest(residual_count, lit(1)) / (context_count * residual_mass)
    )
    backoff = log10(
        (residual_count / residual_mass + _DISCOUNT * n_successors) / context_count
    )
    retained = materialize_parquet(
        context_totals.join(
            context_stats.hint("shuffle_hash"), col("key") == col("context")
        )
        .where(divergence > n_successors * math.log(max(tokens, 1)) / 2)
        .select(*context_totals.columns, "followers", backoff.alias("backoff")),
        temp_dir,
    )

    smoothed_prob = (
        count - _DISCOUNT + _DISCOUNT * n_successors * suffix_prob
    ) / context_count
    smoothing_params = retained.select(
        col("key").alias("context"), "occurrences", "followers", "backoff"
    )
    level = phrases.join(
        smoothing_params.hint("shuffle_hash"), "context", "left"
    ).select(
        *("shard", "key", "count"),
        coalesce(smoothed_prob, suffix_prob).alias("chance"),
        (log10(smoothed_prob / suffix_prob) - col("backoff")).alias("gain"),
    )
    return retained, materialize_parquet(level, temp_dir)


def _bloom_filter_bits(keys: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's byte index and bit mask in a Bloom filter of `n_bytes` bytes."""
    hashes = pd.util.hash_array(keys)
    return ((hashes >> 3) % n_bytes).view(np.int64), np.uint8(1) << (
        hashes.astype(np.uint8) & 7
    )


def _build_bloom_filters(phrases: DataFrame, n_shards: int, n_bytes: int) -> np.ndarray:
    def build_shard_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, entries in _iter_rows(batches):
            bits = np.zeros(n_bytes, np.uint8)
            np.bitwise_or.at(
                bits,
                *_bloom_filter_bits(entries.values.field("key").to_numpy(), n_bytes),
            )
            yield pa.record_batch({"shard": [shard.as_py()], "bits": [bits.tobytes()]})

    filters = np.zeros((n_shards, n_bytes), np.uint8)
    for shard, bits in phrases.mapInArrow(
        build_shard_filters, "shard long, bits binary"
    ).collect():
        filters[shard] = np.frombuffer(bits, np.uint8)
    return filters


def _find_candidate_windows(
    windows: np.ndarray, filters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows with a Bloom filter hit, and the longest candidate phrase of each."""
    shard_ids = _assign_shards(windows, len(filters))
    max_lengths = np.zeros(windows.shape[1], np.int64)
    for length, keys in enumerate(_ngram_keys(windows)[1:], 2):
        byte_idx, mask = _bloom_filter_bits(keys, filters.shape[1])
        max_lengths[(filters[shard_ids, byte_idx] & mask) > 0] = length
    idx = np.flatnonzero(max_lengths)
    return idx, np.where(
        np.arange(len(windows))[:, None] < max_lengths[idx],
        windows.take(idx, 1),
        _PADDING_ID,
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    hot_vocab: pa.Table,
    max_context: int,
    filters: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """For each slice, yield one `block` of candidate windows per shard and one `sums` row.

    `sums` holds each text's partial sums, computed with rare words treated as unseen, and the list of those words.
    """
    hot_words = hot_vocab["word"].combine_chunks()
    weights = np.append(hot_vocab["weight"].to_numpy(), 0)
    log_counts = np.log10(np.append(hot_vocab["count"].to_numpy(), 0) + 0.5)
    for slice_id, batch in enumerate(
        slice_text_batches(batches, _SLICE_BYTES), TaskContext.get().partitionId() << 32
    ):
        tokens, offsets = _tokenize(batch)
        hot_indices = lookup_word_indices(tokens, hot_words)
        rare = pa.ListArray.from_arrays(
            lengths_to_offsets(hot_indices < 0)[offsets].astype(np.int32),
            tokens.filter(hot_indices < 0),
        )
        totals = [
            np.add.reduceat(values[hot_indices], offsets[:-1])
            for values in (log_counts, weights)
        ]
        sums = pa.record_batch(
            [batch["doc_id"], np.diff(offsets), *totals, rare],
            ["doc_id", "n_tokens", "log_counts", "lift", "rare"],
        )
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            stream, sums.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(sums)

        doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        idx, windows = _find_candidate_windows(
            _build_context_windows(
                _word_ids(tokens, hot_indices), offsets, max_context
            ),
            filters,
        )
        shard_ids, blocks = _serialize_by_shard(windows, doc_indices[idx], len(filters))
        yield pa.record_batch(
            {
                # The sums need no lookup, so they pass through under their own negative shard id.
                "shard": [*shard_ids, -1 - slice_id],
                "slice": [slice_id] * (len(shard_ids) + 1),
                "block": pa.array([*blocks, None], pa.binary()),
                "sums": [*[None] * len(shard_ids), stream.getvalue().to_pybytes()],
            }
        )


def _lookup_phrase_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Look up the phrase weights for each block of windows and sum them per text.

    The input must be sorted so that each shard's entries precede its requests.
    """
    schema = pa.schema({"slice": pa.int64(), "block": pa.binary(), "sums": pa.binary()})
    loaded_shard = None
    for batch in batches:
        responses = []
        for shard, slice_id, block, sums, entries in _iter_rows([batch]):
            if entries.is_valid:
                keys, weights = (field.to_numpy() for field in entries.values.flatten())
                codes, keys = pd.factorize(keys)
                loaded_shard, index, weights = (
                    shard.as_py(),
                    pd.Index(keys),
                    np.append(np.bincount(codes, weights), 0),
                )
            elif sums.is_valid:
                responses.append({"slice": slice_id.as_py(), "sums": sums.as_py()})
            elif shard.as_py() == loaded_shard:
                request = _deserialize_block(block.as_py())
                lifts = np.bincount(
                    request[-1],
                    sum(
                        weights[index.get_indexer(key)]
                        for key in _ngram_keys(request[:-1])[1:]
                    ),
                )
                doc_indices = np.flatnonzero(lifts)
                response = np.stack(
                    [np.diff(doc_indices, prepend=0), lifts[doc_indices].view(np.int64)]
                )
                responses.append(
                    {"slice": slice_id.as_py(), "block": _serialize_block(response)}
                )
        yield pa.RecordBatch.from_pylist(responses, schema)


def _add_lifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each slice's sums with the lookup results from all shards added to `lift`."""
    for _, rows in groupby(_iter_rows(batches), itemgetter(0)):
        _, blocks, streams = zip(*rows)
        (sums,) = (
            pa.ipc.open_stream(stream.as_py()).read_next_batch()
            for stream in streams
            if stream.is_valid
        )
        total_lift = sums["lift"].to_numpy().copy()
        for index_deltas, lifts in (
            _deserialize_block(block.as_py()) for block in blocks if block.is_valid
        ):
            total_lift[np.cumsum(index_deltas)] += lifts.view(float)
        yield pa.record_batch(
            {
                name: total_lift if name == "lift" else sums[name]
                for name in sums.schema.names
            }
        )
