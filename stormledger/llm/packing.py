"""Sequence packing for tokenized documents using the Harmonic bin packing algorithm (Lee and Lee, 1985).

A chunk longer than 1/(k+1) and at most 1/k of the capacity is in size class k, and a sequence of that class holds
exactly k chunks. Sequences are independent, so each task packs its own partition without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormledger.llm.batches import slice_text_batches, sanitize_text
from stormledger.llm.tokens import Encoder, Vocabulary

ID_BYTES = 4

_SEQUENCE_SCHEMA = (
    "size_class int, tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_SLICE_BYTES = 2 * 2**20
_SEQUENCES_PER_BATCH = 512


class DocumentChunk(NamedTuple):
    """A span of `length` consecutive token ids, beginning at token offset `start` in a document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    classes: int = 32,
    max_slack: int = 16,
) -> DataFrame:
    """Tokenize the documents, append `end_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per sequence with `sequence_id`, `size_class`, `tokens`, `ids` (unpadded, little-endian 32-bit)
    and `pieces`. Chunks below 1/`classes` of the capacity, and chunks left in open bins at the end of a task,
    are packed together into class 0 sequences.

    A document is split if it would leave more than `max_slack` tokens of its slot unused. A larger value means fewer
    splits and more padding; at `capacity`, only documents longer than a sequence are split.

    A null or empty text encodes to just `end_id`, and a long text spans as many sequences as needed. All rows are
    packed, including duplicates and rows with a null id, and chunks within a class are packed in input order. Other
    columns are ignored, and empty input yields no sequences. Sequence ids are unique but not consecutive. They
    depend on the input's partitioning and order, so a retried task that reads files reproduces the same sequences.
    """
    if capacity < 1 or classes < 1 or max_slack < 0:
        raise ValueError(
            "The capacity and the number of classes must be positive, and the slack not negative."
        )
    vocabulary = Vocabulary.read(tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunk_documents(
            slice_text_batches(batches, _SLICE_BYTES),
            vocabulary,
            end_id,
            capacity,
            max_slack,
        )
        sequences = (
            _build_sequence_row(*packed_bin)
            for packed_bin in harmonic_bin_pack(chunks, capacity, classes)
        )
        while rows := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    sequences_df = docs.select(col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )
    return sequences_df.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_chunks(sequences_df: DataFrame) -> DataFrame:
    """Explode sequences into one row per chunk, with its document offset, sequence offset and token `ids`."""
    chunk_token_ids = substring(
        "ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    return sequences_df.select(
        "sequence_id", "size_class", "ids", inline("pieces")
    ).withColumn("ids", chunk_token_ids)


def compute_chunk_lengths(
    num_tokens: int, capacity: int, max_slack: int
) -> Iterator[int]:
    """Yield chunk lengths summing to `num_tokens`. Each fills its slot; the last may be up to `max_slack` short."""
    while num_tokens:
        size_class = capacity // num_tokens
        fits_slot = size_class and capacity // size_class - num_tokens <= max_slack
        length = num_tokens if fits_slot else capacity // (size_class + 1)
        yield length
        num_tokens -= length


def harmonic_bin_pack(
    chunks: Iterable[DocumentChunk], capacity: int, classes: int
) -> Iterator[tuple[int, list[DocumentChunk]]]:
    """Yield `(size_class, chunks)` for each bin as soon as it is full. At most one bin per class is open at a time."""
    open_bins: dict[int, list[DocumentChunk]] = defaultdict(list)
    shared_bin_remaining = capacity
    for chunk in chunks:
        size_class = capacity // chunk.length
        if size_class <= classes:
            open_bins[size_class].append(chunk)
            if len(open_bins[size_class]) == size_class:
                yield size_class, open_bins.pop(size_class)
            continue
        if chunk.length > shared_bin_remaining:
            yield 0, open_bins.pop(0)
            shared_bin_remaining = capacity
        open_bins[0].append(chunk)
        shared_bin_remaining -= chunk.length
    for bin_chunks in _first_fit_decreasing(
        chain.from_iterable(open_bins.values()), capacity
    ):
        yield 0, bin_chunks


def _first_fit_decreasing(
    chunks: Iterable[DocumentChunk], capacity: int
) -> list[list[DocumentChunk]]:
    bins: list[list[DocumentChunk]] = []
    remaining_capacities: list[int] = []
    for chunk in sorted(chunks, key=lambda chunk: -chunk.length):
        bin_idx = next(
            (
                i
                for i, remaining in enumerate(remaining_capacities)
                if chunk.length <= remaining
            ),
            len(bins),
        )
        if bin_idx == len(bins):
            bins.append([])
            remaining_capacities.append(capacity)
        bins[bin_idx].append(chunk)
        remaining_capacities[bin_idx] -= chunk.length
    return bins


def _chunk_documents(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int,
    max_slack: int,
) -> Iterator[DocumentChunk]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        token_ids, offsets = encoder.encode(batch["text"])
        token_bytes = (
            np.insert(token_ids, offsets[1:], end_id)
            .astype("<u4", copy=False)
            .tobytes()
        )
        byte_offset = 0
        for doc_id, num_tokens in zip(
            batch["doc_id"].to_pylist(), (np.diff(offsets) + 1).tolist()
        ):
            start = 0
            for length in compute_chunk_lengths(num_tokens, capacity, max_slack):
                yield DocumentChunk(
                    doc_id,
                    start,
                    length,
                    num_tokens,
                    token_bytes[byte_offset : byte_offset + length * ID_BYTES],
                )
                start += length
                byte_offset += length * ID_BYTES


def _build_sequence_row(
    size_class: int, chunks: list[DocumentChunk]
) -> dict[str, object]:
    offsets = list(accumulate((chunk.length for chunk in chunks), initial=0))
    return {
        "size_class": size_class,
        "tokens": offsets[-1],
        "ids": b"".join(chunk.ids for chunk in chunks),
        "pieces": [
            (chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, offset)
            for chunk, offset in zip(chunks, offsets)
        ],
    }
