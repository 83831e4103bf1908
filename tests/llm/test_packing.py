import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stormledger.llm import tokens
from stormledger.llm.packing import (
    DocumentChunk,
    compute_chunk_lengths,
    harmonic_bin_pack,
    pack_sequences,
    explode_chunks,
)
from stormledger.llm.queries import packed_pieces
from stormledger.llm.tables import default_tokenizer_file
from tests.compare import assert_rows, physical_plan, to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    path = os.path.join(os.path.dirname(default_tokenizer_file()), name)
    rng = random.Random(1)
    parts = [
        *"  \n\n\t\r\x0b\x1c\x85\xa0  　aZ9.!é中😀",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        "<|",
    ]
    encoder = tokens.Encoder(tokens.Vocabulary.read(path))
    tokenizer = Tokenizer.from_file(path)
    for _ in range(4):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            doc_token_ids.tolist()
            for doc_token_ids in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_packs_each_token_exactly_once_with_low_padding(spark, corpus_folder):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 3 * seed) for seed in range(1, 300)),
        prose("long", 100_000),
    ]
    chunks = packed_pieces(spark, corpus_folder(documents=enumerate(texts))).collect()
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        by_document[chunk.doc_id].append(chunk)
        by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        start = 0
        for chunk in by_document[doc_id]:
            assert (chunk.start, chunk.doc_tokens) == (start, len(token_ids))
            assert chunk.ids_crc32 == zlib.crc32(
                token_ids[start : start + chunk.length].tobytes()
            )
            start += chunk.length
        assert start == len(token_ids)
    for spans in map(sorted, by_sequence.values()):
        ends = np.cumsum([length for _, length in spans])
        assert [offset for offset, _ in spans] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert sum(chunk.length for chunk in chunks) > 0.98 * 1024 * len(by_sequence)


def test_class_k_bin_holds_k_chunks_of_same_size_class():
    rng = random.Random(2)
    chunks = [
        DocumentChunk(doc_id, 0, rng.randint(1, 120), 0, b"") for doc_id in range(3000)
    ]
    bins = list(harmonic_bin_pack(chunks, capacity=120, classes=6))
    assert sorted(chunk for _, contents in bins for chunk in contents) == chunks
    for size_class, contents in bins:
        assert sum(chunk.length for chunk in contents) <= 120
        assert (
            not size_class
            or [120 // chunk.length for chunk in contents] == [size_class] * size_class
        )


def test_splits_documents_only_as_needed_to_meet_max_slack():
    assert list(compute_chunk_lengths(1724, 1024, max_slack=16)) == [1024, 512, 188]
    assert list(compute_chunk_lengths(1724, 1024, max_slack=0)) == [1024, 512, 170, 18]
    assert list(compute_chunk_lengths(1724, 1024, max_slack=1024)) == [1024, 700]


def test_packs_duplicate_rows_and_null_ids_without_shuffle(corpus):
    sequences_df = pack_sequences(
        corpus((1, "hi"), (1, "hi"), (None, None)),
        default_tokenizer_file(),
        8,
        end_id=7,
    )
    encoded_hi = np.array([5303, 7], "<u4").tobytes()
    assert_rows(
        explode_chunks(sequences_df).select("doc_id", "ids"),
        [(1, encoded_hi), (1, encoded_hi), (None, encoded_hi[4:])],
    )
    assert (
        max(
            Counter(
                to_sorted_rows(sequences_df.coalesce(1).select("sequence_id"))
            ).values()
        )
        == 1
    )
    assert "Exchange" not in physical_plan(sequences_df)


def test_empty_corpus_returns_no_sequences(corpus):
    assert pack_sequences(corpus(), default_tokenizer_file()).isEmpty()
