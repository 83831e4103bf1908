"""A semi-Markov conditional random field that finds typed spans (Sarawagi and Cohen, 2004).

Each candidate segment is scored per kind from span-level features: its shape, length, checksum, words and context
words. A labelling's score is the sum of its segment scores, plus a transition weight for each pair of adjacent
segments; tokens outside all segments contribute zero. Dynamic programming decodes boundaries and kinds jointly.

A candidate has at most `MAX_TOKENS` tokens from one line, is aligned to word boundaries, and contains a *cue*: a digit,
an at sign, the word "dot" in any case, or a word that begins with a capital letter in any script.

Nearly all candidates in prose score far too low to be part of an optimal labelling. The search prunes them using an
upper bound computed per token, and scores only the rest. Pruning reduces the cost without changing the result.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from stormledger.llm.batches import balanced_slices, lengths_to_offsets, concat_ranges

MAX_TOKENS = 16

# Matches every line that contains a cue, so other lines can be filtered out in Arrow.
CUE_PATTERN = r"[\p{Nd}@\p{Lu}\p{Lt}]|(?:^|\PL)(?i:dot)(?:\PL|$)"

_CONTEXT_TOKENS = 3
_TOKEN_PATTERN = re.compile(r"\s*(?:[^\W\d_]+|\d+|\S)")
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(2**16))))
_BYTES_AT_ONCE = 2**18
_TOKENS_AT_ONCE = 4096
_CAPITALS, _CAPITALISED, _PLAIN = map(zlib.crc32, (b"XX", b"Xx", b"xx"))
_NUMBER_SHAPES = [zlib.crc32(b"%d digits" % num_digits) for num_digits in range(1, 21)]
_MAX_DIGITS = 30
_FEATURE_BITS = 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Conservative bound on a score's rounding error, as a fraction of the largest weight.
_ROUNDING_TOLERANCE = 1e-3


class Span(NamedTuple):
    """A typed text span. Offsets are in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


class _TokenFeatures(NamedTuple):
    """Per-token features. `checksum` is the Luhn sum, and `shifted_checksum` is the sum with a zero appended."""

    word: int = 0
    shape: int = 0
    digits: int = 0
    checksum: int = 0
    shifted_checksum: int = 0
    may_start: bool = False
    may_end: bool = False
    is_cue: bool = False


class _TokenChunk(NamedTuple):
    """A flat token sequence with each token's `line`, offsets, and `code` (its index in `vocabulary`).

    Lines are separated by padding, whose `line` is -1. Only `owned` tokens can start segments; the rest are context.
    """

    line: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    code: np.ndarray
    vocabulary: np.ndarray
    owned: slice = slice(None)


class Lattice:
    """Candidate segments for a batch of lines, stored as `first` and `last` token indices with hashed `features`.

    Lines are flattened into one token sequence, separated by padding. Candidates rejected by `pruner` are excluded.
    """

    def __init__(
        self, lines: Sequence[str] | _TokenChunk, pruner: _SegmentPruner | None = None
    ) -> None:
        chunk = (
            lines
            if isinstance(lines, _TokenChunk)
            else _tokenize(pa.array(lines, pa.large_string()))
        )
        self.line = chunk.line
        self.starts = chunk.starts
        self.ends = chunk.ends
        tokens = _TokenFeatures(*chunk.vocabulary.take(chunk.code, 0).T.copy())
        adjoins_prev = self.starts == np.roll(self.ends, 1)
        shape_hashes = _hash(-1, tokens.shape, adjoins_prev, np.roll(tokens.shape, 1))
        word_hashes = _hash(-2, tokens.word * (tokens.word != np.roll(tokens.word, 1)))
        self.token_features = _hashes_to_slots(np.stack([shape_hashes, word_hashes]))
        start_slots, end_slots = _edge_features(tokens, adjoins_prev)

        mid_word = adjoins_prev & tokens.may_end & np.roll(tokens.may_end, 1)
        may_start = np.zeros(len(adjoins_prev), bool)
        may_start[chunk.owned] = (tokens.may_start > mid_word)[chunk.owned]
        cue_offsets = lengths_to_offsets(tokens.is_cue)
        is_candidate = may_start & _last_token_values(
            tokens.may_end > np.roll(mid_word, -1)
        )
        is_candidate &= (_last_token_values(self.line) == self.line) & (
            _last_token_values(cue_offsets[1:]) > cue_offsets[:-1]
        )
        if pruner:
            is_candidate &= pruner.passes(
                tokens, start_slots, self.token_features, end_slots
            )
        self.first, length = np.divmod(np.flatnonzero(is_candidate.T), MAX_TOKENS)
        self.last = self.first + length
        span_features = _span_features(self.first, self.last, tokens, adjoins_prev)
        start_features = start_slots.take(self.first, 1)
        end_features = end_slots.take(self.last, 1)
        self.features = np.vstack(
            [
                span_features,
                start_features[0],
                end_features[0],
                start_features[1:],
                end_features[1:],
            ]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return scores by candidate and kind. Each token after a segment's first adds its token-level weights."""
        prefix_scores = np.cumsum(
            weights.take(self.token_features, 0).sum(axis=0), axis=0, dtype=float
        )
        span_scores = weights.take(self.features[0], 0)
        for feature in self.features[1:]:
            span_scores += weights.take(feature, 0)
        scores = prefix_scores.take(self.last, 0)
        scores += span_scores
        scores -= prefix_scores.take(self.first, 0)
        return scores

    def gradient(self, score_grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature slots and their weight gradients, given the gradient with respect to `scores`."""
        deltas = np.zeros((len(self.line) + 1, score_grad.shape[1]))
        np.add.at(deltas, self.first + 1, score_grad)
        np.subtract.at(deltas, self.last + 1, score_grad)
        token_grad = np.cumsum(deltas, axis=0)[:-1]
        active = np.flatnonzero(np.abs(score_grad).max(axis=1, initial=0) > 1e-6)
        slots, slot_idx = np.unique(
            np.append(self.features[:, active], self.token_features),
            return_inverse=True,
        )
        contributions = np.vstack(
            [
                *[score_grad[active]] * len(self.features),
                *[token_grad] * len(self.token_features),
            ]
        )
        return slots, np.stack(
            [np.bincount(slot_idx, column) for column in contributions.T], axis=1
        )


@dataclass(frozen=True)
class SemiCrf:
    """A model with `weights` indexed by feature slot and kind, and `transitions` by the kinds of adjacent segments."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        epochs: int = 4,
        batch_size: int = 64,
        learning_rate: float = 0.3,
    ) -> SemiCrf:
        """Maximise the conditional likelihood of annotated lines with AdaGrad.

        A span that is not a candidate segment is treated as unlabelled text. A line's spans must not overlap.
        """
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        if not kinds:
            raise ValueError("The examples mark no span.")
        model = cls(
            kinds,
            np.zeros((2**_FEATURE_BITS, len(kinds)), np.float32),
            np.zeros((len(kinds), len(kinds))),
        )
        shuffled = [
            examples[i] for i in np.random.default_rng(0).permutation(len(examples))
        ]
        batches = [
            _build_training_lattice(shuffled[i : i + batch_size], kinds)
            for i in range(0, len(shuffled), batch_size)
        ]
        weight_sq_grads = np.full(model.weights.shape, 0.1)
        transition_sq_grads = np.full(model.transitions.shape, 0.1)
        for lattice, labels, transition_counts in batches * epochs:
            marginals, expected_counts = model.expectations(lattice)
            slots, grad = lattice.gradient(labels - marginals)
            weight_sq_grads[slots] += grad**2
            model.weights[slots] += (
                learning_rate * grad / np.sqrt(weight_sq_grads[slots])
            )
            transition_sq_grads += (transition_counts - expected_counts) ** 2
            model.transitions[:] += (
                learning_rate
                * (transition_counts - expected_counts)
                / np.sqrt(transition_sq_grads)
            )
        return model

    def expectations(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's marginal probability per kind, and the expected transition counts.

        The forward-backward algorithm is vectorised across all lines of the lattice.
        """
        line = lattice.line[lattice.first]
        line_starts = np.full(lattice.line.max() + 1, len(lattice.line))
        np.minimum.at(line_starts, line, lattice.first)
        start = lattice.first - line_starts[line]
        end = lattice.last + 1 - line_starts[line]
        scores = lattice.scores(self.weights)
        max_end = end.max(initial=0)
        alpha_start, alpha_end, log_z = _forward(
            line, start, end, scores, self.transitions, len(line_starts)
        )
        beta_end, beta_start, _ = _forward(
            line,
            max_end - end,
            max_end - start,
            scores,
            self.transitions.T,
            len(line_starts),
        )
        marginals = np.exp(
            alpha_start[start, line]
            + scores
            + beta_end[max_end - end, line]
            - log_z[line, None]
        )
        transition_log_probs = (
            alpha_end[:, :, :, None]
            + self.transitions
            + beta_start[::-1, :, None, :]
            - log_z[:, None, None]
        )
        return marginals, np.exp(transition_log_probs).sum(axis=(0, 1))

    def find(self, lines: Sequence[str] | pa.Array) -> list[list[Span]]:
        """Return the spans of each line's optimal labelling. Lines of any length are scored in overlapping chunks.

        Segments that score too low for transition weights to compensate cannot be optimal and are pruned.
        """
        min_score = -2 * max(self.transitions.max(), 0)
        pruner = _SegmentPruner(self.weights, min_score)
        segments_by_line: list[list[tuple]] = [[] for _ in range(len(lines))]
        for line_offset, token_offset, chunk in _iter_token_chunks(
            pa.array(lines, pa.large_string())
        ):
            lattice = Lattice(chunk, pruner)
            scores = lattice.scores(self.weights)
            for i, kind in zip(
                *np.divmod(np.flatnonzero(scores > min_score), len(self.kinds))
            ):
                first, last = lattice.first[i], lattice.last[i]
                span = Span(
                    self.kinds[kind],
                    int(lattice.starts[first]),
                    int(lattice.ends[last]),
                )
                segment = (
                    token_offset + last + 1,
                    token_offset + first,
                    kind,
                    scores[i, kind],
                    span,
                )
                segments_by_line[line_offset + lattice.line[first]].append(segment)
        return [
            _viterbi_decode(segments, self.transitions) for segments in segments_by_line
        ]


class _SegmentPruner:
    """Prunes segments that cannot score above `min_score` for any kind, using a cheap upper bound.

    Token-level features are bounded by their maximum weight across kinds. Span-level features are bounded by their
    maximum contribution to any segment with the same token and digit counts.
    """

    def __init__(self, weights: np.ndarray, min_score: float) -> None:
        def max_end_weights(shapes: list[int]) -> np.ndarray:
            return weights[
                _end_features(
                    *np.meshgrid([False, True], [False, True], shapes)
                ).ravel()
            ].max(axis=0)

        self.floor = min_score - _ROUNDING_TOLERANCE * max(
            weights.max(), -weights.min()
        )
        self.highest = reduce(np.maximum, weights.T)
        shape_bound = np.array([kind_weights.max() for kind_weights in weights.T])
        bound_by_length = weights[_length_features()].sum(axis=0) + shape_bound
        bound_by_digits = (
            weights[_digit_features()]
            .sum(axis=0)
            .reshape(_MAX_DIGITS + 1, 2, -1)
            .max(axis=1)
        )
        bound_by_digits[0] += max_end_weights([_CAPITALS, _CAPITALISED, _PLAIN])
        bound_by_digits[1:] += max_end_weights(
            [_CAPITALS, _CAPITALISED, _PLAIN, *_NUMBER_SHAPES]
        )
        self.whole = (bound_by_length[:, None] + bound_by_digits).max(axis=2)

    def passes(
        self,
        tokens: _TokenFeatures,
        start_slots: np.ndarray,
        token_slots: np.ndarray,
        end_slots: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the segments that could score above `floor`, indexed by length and first token."""
        prefix_bound = np.cumsum(
            self.highest.take(token_slots).sum(axis=0), dtype=float
        )
        start_bound = self.highest.take(start_slots).sum(axis=0) - prefix_bound
        end_bound = self.highest.take(end_slots).sum(axis=0) + prefix_bound
        bound = self.whole[:, :1] + _last_token_values(end_bound)
        digit_offsets = lengths_to_offsets(tokens.digits)
        near_digit_idx = np.flatnonzero(
            _last_token_values(tokens.digits > 0).any(axis=0)
        )
        num_digits = np.clip(
            _last_token_values(digit_offsets[1:])[:, near_digit_idx]
            - digit_offsets[near_digit_idx],
            0,
            _MAX_DIGITS,
        )
        bound[:, near_digit_idx] += np.take_along_axis(
            self.whole - self.whole[:, :1], num_digits, axis=1
        )
        return bound >= self.floor - start_bound


def _pieces(line: str) -> list[str]:
    """Split a line into runs of letters, runs of digits, and single other characters, keeping leading whitespace."""
    return _TOKEN_PATTERN.findall(line.rstrip())


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )


def _tokenize_words(words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Return the `_pieces` lists and each word's index into them. An alphabetic word is a single piece."""
    word_strings = words.to_numpy(zero_copy_only=False)
    is_alpha = np.fromiter(map(str.isalpha, word_strings), bool)
    singletons = pa.ListArray.from_arrays(
        np.arange(is_alpha.sum() + 1), words.filter(is_alpha)
    )
    piece_lists = pa.concat_arrays(
        [singletons, pa.array(map(_pieces, word_strings[~is_alpha]), singletons.type)]
    )
    return (
        piece_lists,
        np.where(is_alpha, np.cumsum(is_alpha), len(singletons) + np.cumsum(~is_alpha))
        - 1,
    )


def _tokenize(lines: pa.Array) -> _TokenChunk:
    """Tokenize lines, splitting on spaces in Arrow so that Python processes each distinct word and token only once."""
    word_lists = pc.split_pattern(lines, " ")
    words = word_lists.flatten().dictionary_encode()
    piece_lists, list_idx = _tokenize_words(words.dictionary)
    pieces = piece_lists.flatten()
    offsets = piece_lists.offsets.to_numpy()
    token_strings = pc.utf8_ltrim(pieces, _WHITESPACE_CHARS)
    tokens = token_strings.dictionary_encode()
    piece_ends = _group_end_offsets(pc.utf8_length(pieces).to_numpy(), offsets)

    word_ids = words.indices.to_numpy()
    word_widths = pc.utf8_length(words.dictionary).to_numpy().take(word_ids) + 1
    piece_counts = np.diff(offsets)[list_idx].take(word_ids)
    piece_idx = concat_ranges(offsets[list_idx].take(word_ids), piece_counts)
    ends = (
        np.repeat(
            _group_end_offsets(word_widths, word_lists.offsets.to_numpy())
            - word_widths,
            piece_counts,
        )
        + piece_ends[piece_idx]
    )
    line = np.repeat(pc.list_parent_indices(word_lists).to_numpy(), piece_counts)
    positions = np.arange(len(line)) + _CONTEXT_TOKENS * (line + 1)

    def pad(values: np.ndarray, fill_value: int = 0) -> np.ndarray:
        sequence = np.full(
            len(line) + _CONTEXT_TOKENS * (len(lines) + 1), fill_value, np.int32
        )
        sequence[positions] = values
        return sequence

    starts = ends - pc.utf8_length(token_strings).to_numpy()[piece_idx]
    token_ids = tokens.indices.to_numpy()[piece_idx] + 1
    return _TokenChunk(
        pad(line, -1),
        pad(starts),
        pad(ends),
        pad(token_ids),
        _build_vocabulary_features(tokens.dictionary),
    )


def _group_end_offsets(lengths: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
    """Return each item's end offset relative to the start of its group. `group_offsets` delimits the groups."""
    offsets = lengths_to_offsets(lengths)
    return offsets[1:] - np.repeat(offsets[group_offsets[:-1]], np.diff(group_offsets))


def _iter_token_chunks(lines: pa.Array) -> Iterator[tuple[int, int, _TokenChunk]]:
    """Yield (batch line offset, token offset within the batch, chunk). Each token is owned by exactly one chunk."""
    for batch in balanced_slices(
        lengths_to_offsets(pc.binary_length(lines).to_numpy()), _BYTES_AT_ONCE
    ):
        *columns, vocabulary, _ = _tokenize(lines[batch])
        owned = slice(_CONTEXT_TOKENS, _CONTEXT_TOKENS + _TOKENS_AT_ONCE)
        for token_offset in range(
            0, len(columns[0]) - 2 * _CONTEXT_TOKENS, _TOKENS_AT_ONCE
        ):
            window = slice(
                token_offset, token_offset + owned.stop + MAX_TOKENS + _CONTEXT_TOKENS
            )
            yield batch.start, token_offset, _TokenChunk(
                *(column[window] for column in columns), vocabulary, owned
            )


def _last_token_values(values: np.ndarray) -> np.ndarray:
    """Return the value at each segment's last token, indexed by length and first token."""
    return sliding_window_view(
        np.append(values, np.zeros(MAX_TOKENS - 1, values.dtype)), len(values)
    )


def _extract_token_features(token: str) -> _TokenFeatures:
    if token.isdecimal():
        word_hash = _NUMBER_SHAPES[min(len(token), len(_NUMBER_SHAPES)) - 1]
        return _TokenFeatures(
            word_hash,
            word_hash,
            len(token),
            luhn_sum(token),
            luhn_sum(f"{token}0"),
            True,
            True,
            True,
        )
    if not token.isalnum():
        word_hash = zlib.crc32(token.encode())
        return _TokenFeatures(
            word_hash, word_hash, 0, 0, 0, token in "(+", False, token == "@"
        )
    lowered, initial = token.lower(), token[0]
    shape = (
        _CAPITALS
        if token.isupper() and len(token) > 1
        else _CAPITALISED if initial.isupper() else _PLAIN
    )
    is_cue = lowered == "dot" or (initial.istitle() and initial.isalpha())
    return _TokenFeatures(
        zlib.crc32(lowered.encode()), shape, 0, 0, 0, True, True, is_cue
    )


def _build_vocabulary_features(tokens: pa.Array) -> np.ndarray:
    """Build one `_TokenFeatures` row for padding and one per token. Plain lowercase words differ only in `word`."""
    token_strings = tokens.to_numpy(zero_copy_only=False)
    is_plain = np.fromiter(map(str.isalpha, token_strings), bool) & np.fromiter(
        map(str.islower, token_strings), bool
    )
    is_plain &= token_strings != "dot"
    rows = np.tile(
        np.array(_extract_token_features("plain"), np.int64),
        (len(token_strings) + 1, 1),
    )
    rows[1:][is_plain, 0] = np.fromiter(
        map(zlib.crc32, map(str.encode, token_strings[is_plain])), np.int64
    )
    other_features = chain.from_iterable(
        chain(
            [_TokenFeatures()], map(_extract_token_features, token_strings[~is_plain])
        )
    )
    rows[np.append(True, ~is_plain)] = np.fromiter(other_features, np.int64).reshape(
        -1, len(_TokenFeatures._fields)
    )
    return rows


def _hash(template: int, *parts: np.ndarray) -> np.ndarray:
    hashes = np.array([template]).astype(np.uint64) * _HASH_MULTIPLIER
    for part in parts:
        hashes ^= hashes >> np.uint64(32)
        hashes = np.bitwise_xor(hashes, part, dtype=np.uint64, casting="unsafe")
        hashes *= _HASH_MULTIPLIER
    return hashes


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)


@cache
def _length_features() -> np.ndarray:
    """Return the slots of the bias and length templates, indexed by a segment's token count minus one."""
    lengths = np.arange(MAX_TOKENS)
    return _hashes_to_slots(np.stack([_hash(1, 0 * lengths), _hash(2, lengths)]))


@cache
def _digit_features() -> np.ndarray:
    """Return the slots of the three digit templates, indexed by `2 * num_digits + passes_luhn`."""
    num_digits, passes_luhn = np.divmod(np.arange(2 * _MAX_DIGITS + 2), 2)
    return _hashes_to_slots(
        np.stack(
            [
                _hash(4, num_digits),
                _hash(5, num_digits, passes_luhn),
                _hash(6, num_digits > 12, passes_luhn),
            ]
        )
    )


def _end_features(
    is_multi_token: np.ndarray, first_equals_last: np.ndarray, last_shape: np.ndarray
) -> np.ndarray:
    """Return the slots of the template that compares a segment's first and last tokens."""
    return _hashes_to_slots(_hash(7, is_multi_token, first_equals_last, last_shape))


def _edge_features(
    tokens: _TokenFeatures, adjoins_prev: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundary feature slots for segments that start at each token, and for those that end there."""

    def build_context_window(values: np.ndarray) -> dict[int, np.ndarray]:
        padding = np.zeros(_CONTEXT_TOKENS, values.dtype)
        padded = np.concatenate([padding, values, padding])
        return {
            i - _CONTEXT_TOKENS: padded[i : i + len(values)]
            for i in range(2 * _CONTEXT_TOKENS)
        }

    word = build_context_window(tokens.word)
    shape = build_context_window(tokens.shape)
    adjoins = build_context_window(adjoins_prev)
    start_hashes = [
        _hash(8, word[0]),
        _hash(10, word[-1], shape[0], adjoins[0]),
        _hash(11, word[-2], word[-1]),
        _hash(12, word[-3], word[-2], word[-1]),
        _hash(13, shape[-2], adjoins[-1], shape[-1], adjoins[0], shape[0]),
    ]
    end_hashes = [
        _hash(9, word[0]),
        _hash(14, shape[0], adjoins[1], shape[1]),
        _hash(15, adjoins[1], shape[1], adjoins[2], shape[2]),
        _hash(16, word[1]),
    ]
    return _hashes_to_slots(np.stack(start_hashes)), _hashes_to_slots(
        np.stack(end_hashes)
    )


def _span_features(
    first: np.ndarray,
    last: np.ndarray,
    tokens: _TokenFeatures,
    adjoins_prev: np.ndarray,
) -> np.ndarray:
    """Return the span-level feature slots of each segment.

    Each field of `tokens` is an array. `adjoins_prev` flags tokens that follow the previous one without whitespace.
    """
    word = tokens.word
    shape = tokens.shape
    length = last - first
    unique_starts, start_idx = np.unique(first, return_inverse=True)
    shape_hashes = [_hash(0, shape[unique_starts])]
    shape_codes = _last_token_values(2 * shape + adjoins_prev)
    for step in range(1, length.max(initial=0) + 1):
        shape_hashes.append(
            _hash(0, shape_hashes[-1], shape_codes[step, unique_starts])
        )
    shape_slots = _hashes_to_slots(_hash(3, np.stack(shape_hashes)[length, start_idx]))
    digit_offsets = lengths_to_offsets(tokens.digits)
    num_digits = np.minimum(digit_offsets[last + 1] - digit_offsets[first], _MAX_DIGITS)
    parities = digit_offsets[1:] % 2
    prefix_sums = np.stack(
        [
            lengths_to_offsets(
                np.where(parities == parity, tokens.checksum, tokens.shifted_checksum)
            )
            for parity in (0, 1)
        ]
    )
    passes_luhn = (
        prefix_sums[parities[last], last + 1] - prefix_sums[parities[last], first]
    ) % 10 == 0
    end_slots = _end_features(length > 0, word[first] == word[last], shape[last])
    digit_slots = _digit_features().take(2 * num_digits + passes_luhn, 1)
    return np.vstack(
        [_length_features().take(length, 1), shape_slots, digit_slots, end_slots]
    )


def _build_training_lattice(
    examples: Sequence[Example], kinds: Sequence[str]
) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """Return the examples' lattice, the gold labels by candidate and kind, and the observed transition counts."""
    lattice = Lattice([line for line, _ in examples])
    line = lattice.line[lattice.first]
    start = lattice.starts[lattice.first]
    end = lattice.ends[lattice.last]
    labels = np.zeros((len(line), len(kinds)), bool)
    for line_idx, (_, spans) in enumerate(examples):
        for span in spans:
            labels[:, kinds.index(span.kind)] |= (
                (line == line_idx) & (start == span.start) & (end == span.end)
            )
    segment_idx, kind = np.nonzero(labels)
    adjacent_idx = np.flatnonzero(
        lattice.first[segment_idx[1:]] == lattice.last[segment_idx[:-1]] + 1
    )
    transition_counts = np.zeros((len(kinds), len(kinds)))
    np.add.at(transition_counts, (kind[adjacent_idx], kind[adjacent_idx + 1]), 1)
    return lattice, labels, transition_counts


def _forward(
    line: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
    lines: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward algorithm in log space.

    Returns the log sums over labellings just before a segment starts and just after one ends, both indexed by
    position, line and kind, followed by each line's log partition function.
    """
    max_end = end.max(initial=0)
    alpha_start = np.zeros((max_end + 1, lines, len(transitions)))
    alpha_end = np.full_like(alpha_start, -np.inf)
    log_z = np.zeros(lines)
    indices_by_end = np.split(
        np.argsort(end.astype(np.int32), kind="stable"),
        lengths_to_offsets(np.bincount(end))[1:-1],
    )
    for position, idx in enumerate(indices_by_end[1:], 1):
        path_scores = alpha_start[start[idx], line[idx]] + scores[idx]
        log_scale = log_z.copy()
        np.maximum.at(log_scale, line[idx], path_scores.max(axis=1, initial=-np.inf))
        end_mass = (np.arange(lines)[:, None] == line[idx]) @ np.exp(
            path_scores - log_scale[line[idx], None]
        )
        outside_mass = np.exp(log_z - log_scale)[:, None]
        alpha_end[position] = (
            np.log(end_mass, where=end_mass > 0, out=alpha_end[position])
            + log_scale[:, None]
        )
        alpha_start[position] = (
            np.log(outside_mass + end_mass @ np.exp(transitions)) + log_scale[:, None]
        )
        log_z = np.log(outside_mass[:, 0] + end_mass.sum(axis=1)) + log_scale
    return alpha_start, alpha_end, log_z


def _viterbi_decode(segments: list[tuple], transitions: np.ndarray) -> list[Span]:
    """Run Viterbi decoding over (end token, start token, kind, score, span) tuples, storing paths as linked lists."""
    ends, best_paths = [-1], [(0.0, None)]
    paths_by_end: dict[int, list[tuple]] = {}
    for end, start, kind, score, span in sorted(segments):
        path_score, path = best_paths[bisect_right(ends, start - 1) - 1]
        for prev_score, prev_kind, prev_path in paths_by_end.get(start, ()):
            if prev_score + transitions[prev_kind, kind] > path_score:
                path_score = prev_score + transitions[prev_kind, kind]
                path = prev_path
        paths_by_end.setdefault(end, []).append(
            (path_score + score, kind, (span, path))
        )
        if path_score + score > best_paths[-1][0]:
            ends.append(end)
            best_paths.append((path_score + score, (span, path)))
    spans, path = [], best_paths[-1][1]
    while path:
        span, path = path
        spans.append(span)
    return spans[::-1]
