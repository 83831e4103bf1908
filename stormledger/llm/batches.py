"""Helpers for processing Arrow text batches within a task, a few megabytes at a time."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 4 * 2**20

# End-of-text token for the language models. It cannot collide with a lowercased word.
END = "END"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit(""))).alias("text")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to one slice of rows at a time, returning one value per complete text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in balanced_slices(to_buffers(texts)[1], slice_bytes)
            ]
        )

    return arrow_udf(apply_to_slices, return_type)(sanitize_text(text))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of up to roughly `slice_bytes` of `text`."""
    for batch in batches:
        for row_slice in balanced_slices(to_buffers(batch["text"])[1], slice_bytes):
            yield batch[row_slice]


def balanced_slices(offsets: np.ndarray, target_size: int) -> list[slice]:
    """Split the items delimited by `offsets` into similarly sized slices of at most `target_size` plus one item."""
    target_offsets = np.linspace(
        0, offsets[-1], math.ceil(offsets[-1] / target_size) + 1
    )[:-1]
    boundaries = np.unique(
        [0, *np.searchsorted(offsets, target_offsets), len(offsets) - 1]
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the offsets delimiting its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a `pa.string()` or `pa.binary()` array from data and offsets. Inverse of `to_buffers`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any of the equal-length key arrays changes value, including index 0."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    if is_non_empty.all():
        return words, offsets
    return words.filter(is_non_empty), lengths_to_offsets(is_non_empty)[offsets]


def split_words_with_end_token(
    lowercase_texts: pa.Array,
) -> tuple[pa.Array, np.ndarray]:
    """Split texts like `split_words`, appending the `END` token to each text's words."""
    return split_words(
        pc.binary_join_element_wise(lowercase_texts.cast(pa.string()), END, " ")
    )


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return (
        pc.index_in(words, value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
