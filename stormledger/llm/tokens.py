"""Batch tokenization that deduplicates words and caches their token ids to avoid repeated tokenizer calls."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stormledger.llm.batches import (
    balanced_slices,
    lengths_to_offsets,
    from_buffers,
    to_buffers,
)

_REMEMBERED_WORDS = 250_000
_WORDS_PER_STRING = 256
_BYTES_PER_CALL = 2**16


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition.

    `token_bytes` holds the byte length of each token by id, or is None if texts cannot be tokenized word by word.
    """

    definition: str
    token_bytes: np.ndarray | None

    @classmethod
    def read(cls, tokenizer_file: str) -> Vocabulary:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_level(config):
            return cls(definition, None)
        lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        return cls(
            definition,
            np.bincount(list(lengths), list(lengths.values())).astype(np.int32),
        )


class Encoder:
    """Batch encoder that matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A plain byte-level tokenizer starts a new token wherever whitespace follows non-whitespace. For these tokenizers,
    texts are split at those boundaries and each word's token ids are cached. All other tokenizers encode the full
    texts.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = vocabulary.token_bytes
        if self._token_bytes is not None:
            # Disable the built-in cache: it would get no hits, and its memory outlives the tokenizer.
            self._tokenizer.model._resize_cache(0)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._ask(texts)
        data, offsets = to_buffers(texts)
        is_boundary = _is_whitespace_start(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_buffers(data, word_offsets, pa.string()).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        n_cached = len(self._words)
        merged = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        ids = pa.concat_arrays([self._ids, self._learn(merged.dictionary[n_cached:])])
        self._words, self._ids = (
            merged.dictionary[:_REMEMBERED_WORDS],
            ids[:_REMEMBERED_WORDS],
        )
        return ids.take(merged.indices[n_cached:])

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Tokenize uncached words.

        To reduce per-call overhead, words are concatenated where that is safe, and the resulting ids are split back
        into words using the tokens' byte lengths.
        """
        data, offsets = to_buffers(words)
        is_chunk_boundary = ~_is_whitespace_start(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_STRING] = True
        ids, _ = self._ask(from_buffers(data, offsets[is_chunk_boundary], pa.string()))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for batch_slice in balanced_slices(to_buffers(texts)[1], _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _is_whitespace_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are guaranteed not to follow whitespace.

    The mask has one entry per byte plus one for the end offset. In UTF-8, non-ASCII whitespace is encoded as C2
    followed by one byte, or as E1, E2 or E3 followed by two.
    """
    candidates = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    lead = data[candidates - 3]
    mask = np.zeros(len(data) + 1, bool)
    mask[candidates] = (
        (data[candidates - 1] > ord(" "))
        & (data[candidates - 2] != 0xC2)
        & ((lead < 0xE1) | (lead > 0xE3))
    )
    return mask
