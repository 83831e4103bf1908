"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and longest common prefix (LCP) arrays.

A suffix is *S-type* if it sorts before the suffix at the next position, and *L-type* otherwise. An S-type suffix
preceded by an L-type suffix is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, two passes over the array
induce the order of all other suffixes.
"""

from __future__ import annotations

import numpy as np

from stormledger.llm.batches import lengths_to_offsets, concat_ranges

_EMPTY = -1
_SCALAR_STEPS = 128
_MAX_BATCH_SIZE = 2**15


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    return _sort_suffixes(np.append(text.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`, indexed by text position.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position, so only the
    remaining (irreducible) pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    positions = np.arange(size)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.concatenate([[size], suffix_array[:-1]])
    is_irreducible = (
        (np.roll(text, 1) != text[predecessors - 1])
        | (predecessors == 0)
        | (predecessors == size)
    )
    is_irreducible[0] = True
    irreducible = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def eight_byte_words(text: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each offset from 0 through `len(text)`, zero-padding past the end."""
    return np.ndarray(
        len(text) + 1,
        "<u8",
        np.concatenate([text, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def _common_prefix_lengths(
    text: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    words = eight_byte_words(text)
    lengths = len(text) - np.maximum(left_starts, right_starts)
    active, offset = np.arange(len(left_starts)), 0
    while len(active):
        diff_bits = (
            words[left_starts[active] + offset] ^ words[right_starts[active] + offset]
        )
        equal_bytes = (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))).astype(np.int64)
            // 8
        )
        has_mismatch = equal_bytes < 8
        lengths[active[has_mismatch]] = np.minimum(
            lengths[active[has_mismatch]], offset + equal_bytes[has_mismatch]
        )
        offset += 8
        active = active[~has_mismatch & (lengths[active] > offset)]
    return lengths


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array recursively with SA-IS. `symbols` must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    starts = np.flatnonzero(is_lms)

    substring_order = _induced_sort(symbols, is_s_type, starts)
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        substring_order[is_lms[substring_order]]
    ]
    ranks = np.empty(len(starts), np.int32)
    ranks[lms_order] = _rank_substrings(
        symbols, starts[lms_order], np.diff(starts, append=starts[-1])[lms_order] + 1
    )
    if ranks.max() + 1 < len(ranks):
        lms_order = _sort_suffixes(ranks)
    return _induced_sort(symbols, is_s_type, starts[lms_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes by comparing each symbol with the next one that differs from it."""
    deltas = np.diff(symbols, append=np.int32(1))
    run_ends = np.flatnonzero(deltas)
    return np.repeat(deltas[run_ends] > 0, np.diff(run_ends, prepend=-1))


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the dense ranks of already sorted substrings."""
    is_new = np.concatenate([[False], lengths[1:] != lengths[:-1]])
    tied, offset = np.flatnonzero(~is_new)[1:], 0
    while len(tied):
        differs = symbols[starts[tied] + offset] != symbols[starts[tied - 1] + offset]
        is_new[tied[differs]] = True
        offset += 1
        tied = tied[~differs & (lengths[tied] > offset)]
    return np.cumsum(is_new)


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the LMS seeds at their bucket tails, then induce L-type suffixes forwards and S-type ones backwards."""
    offsets = lengths_to_offsets(np.bincount(symbols))
    seed_counts = np.bincount(symbols[seeds], minlength=len(offsets) - 1)
    slots = np.full(len(symbols), _EMPTY)
    slots[concat_ranges(offsets[1:] - seed_counts, seed_counts)] = seeds[
        _stable_sort_with_indices(symbols[seeds])[1]
    ]

    type_counts = np.bincount(2 * symbols + is_s_type, minlength=2 * len(seed_counts))
    is_s_slot = np.repeat(np.tile([False, True], len(seed_counts)), type_counts)
    # Suffix 0 has no predecessor, so it works as a placeholder that the forward pass skips.
    slots[is_s_slot & (slots == _EMPTY)] = 0
    _induce_pass(
        slots, np.roll(np.where(is_s_type, 0, symbols), 1), offsets[:-1].copy()
    )
    slots[1:][is_s_slot[1:]] = _EMPTY
    _induce_pass(
        slots[::-1],
        np.roll(np.where(is_s_type, symbols, 0), 1),
        len(symbols) - offsets[1:],
    )
    return slots


def _induce_pass(
    slots: np.ndarray, prev_buckets: np.ndarray, next_free: np.ndarray
) -> None:
    """For each suffix `i` in `slots`, append suffix `i - 1` to bucket `prev_buckets[i]`, skipping bucket 0.

    All slots up to the next empty one are final, so they can be processed as one vectorized batch. In a run of
    repeated symbols each slot fills the next, so a sequential loop is faster there.
    """
    position, batch_size = 0, _SCALAR_STEPS
    while position < len(slots):
        batch = slots[position : position + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _EMPTY:
            batch = batch[:min_index]
        if len(batch) < _SCALAR_STEPS:
            batch = slots[position : position + _SCALAR_STEPS]
            _append_sequential(
                *map(memoryview, (batch, slots, prev_buckets, next_free))
            )
        else:
            _append_vectorized(batch, slots, prev_buckets, next_free)
        position += len(batch)
        batch_size = min(max(4 * len(batch), batch_size // 2), _MAX_BATCH_SIZE)


def _append_sequential(
    batch: memoryview,
    slots: memoryview,
    prev_buckets: memoryview,
    next_free: memoryview,
) -> None:
    for suffix in batch:
        if bucket := prev_buckets[suffix]:
            slots[next_free[bucket]] = suffix - 1
            next_free[bucket] += 1


def _append_vectorized(
    batch: np.ndarray,
    slots: np.ndarray,
    prev_buckets: np.ndarray,
    next_free: np.ndarray,
) -> None:
    buckets = prev_buckets[batch]
    active = (buckets > 0).nonzero()[0]
    buckets, order = _stable_sort_with_indices(buckets[active])
    positions = np.arange(len(order))
    run_starts = positions.copy()
    run_starts[1:] *= buckets[1:] != buckets[:-1]
    slots[next_free[buckets] + positions - np.maximum.accumulate(run_starts)] = (
        batch[active[order]] - 1
    )
    np.add.at(next_free, buckets, 1)


def _stable_sort_with_indices(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted symbols and their original indices.

    Packing both into one integer and sorting that is faster than a stable argsort.
    """
    packed = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF
