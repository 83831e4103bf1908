import hashlib
import os.path
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormledger.llm import repeats
from stormledger.llm.queries import repeated_passage_removal
from stormledger.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.compare import assert_rows, physical_plan
from tests.conftest import configured
from tests.llm.corpora import EDGE_CASE_TEXTS, prose


def reference_removal(rows, width):
    """Remove duplicate substrings by brute force.

    Yield (doc_id, original byte count, number of removed spans, remaining bytes) for each row.
    """
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[i : i + width]
        for data in encoded_texts
        for i in range(len(data) - width + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        removal_mask = np.zeros(len(data), int)
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                removal_mask[i : i + width] = 1
        remaining_bytes = np.frombuffer(data, np.uint8)[removal_mask == 0].tobytes()
        yield doc_id, len(data), int(
            (np.diff(removal_mask, prepend=0) == 1).sum()
        ), remaining_bytes


def assert_removal_matches_reference(corpus, rows, width, **options):
    result_df = repeats.remove_duplicate_substrings(corpus(*rows), width, **options)
    assert_rows(
        result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept"),
        list(reference_removal(rows, width)),
    )


def assert_suffix_and_lcp_arrays(text):
    order = sorted(range(len(text)), key=lambda i: text[i:])
    expected_lcp = [
        len(os.path.commonprefix([text[i:], text[prev:]]))
        for i, prev in zip(order, [len(text), *order])
    ]
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == order
    assert (
        compute_permuted_lcp(np.frombuffer(text, np.uint8), suffix_array)[
            order
        ].tolist()
        == expected_lcp
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40).map(bytes), st.integers(1, 4)
)
def test_suffix_and_lcp_arrays_match_reference_on_short_texts(text, num_repeats):
    assert_suffix_and_lcp_arrays(text * num_repeats)


@pytest.mark.parametrize(
    "text",
    [
        prose(1, 500).encode() * 2,
        b"a" * 900 + b"b" + b"a" * 900,
        bytes(random.Random(1).choices(b"ab", k=9000)),
    ],
    ids=["prose", "runs", "coin flips"],
)
def test_suffix_and_lcp_arrays_match_reference_on_long_texts(text):
    assert_suffix_and_lcp_arrays(text)


def test_report_matches_brute_force_reference(spark, corpus_folder):
    passage = prose("shared", 90)
    ascii_text = prose("halves", 200).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, 60)}{passage[seed:]}{prose(-seed, 40)}"
            for seed in range(1, 9)
        ),
        *(ascii_text[:150], ascii_text[150:300], ascii_text[:300]),
        *(f"{delimiter}{ascii_text[400:599]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{ascii_text[700:900]}{delimiter}" for delimiter in "12"),
        *("x" * 200, "y" * 201, "ab " * 500, f"{passage}é", f"{passage}è"),
        f"{prose('long', 30_000)}{passage}{prose('tail', 500) * 2}",
    ]
    rows = list(enumerate(texts))
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(remaining_bytes),
            num_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, num_bytes, num_spans, remaining_bytes in reference_removal(
            rows, 200
        )
    ]
    report_df = repeated_passage_removal(spark, corpus_folder(documents=rows))
    assert_rows(report_df, expected)
    assert "ReusedExchange" in physical_plan(report_df)


def test_frequent_line_in_varied_contexts_is_resharded_with_longer_anchors(
    corpus, monkeypatch
):
    original_search = repeats._search_shards
    calls = []
    monkeypatch.setattr(
        repeats,
        "_search_shards",
        lambda *args: calls.append(1) or original_search(*args),
    )
    rng = random.Random(3)
    line = "a line that many pages share"
    contexts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(300)
    ]
    rows = [(i, contexts[i] + line + contexts[-i - 1]) for i in range(150)]
    assert_removal_matches_reference(corpus, rows, 31, shard_bytes=500)
    assert len(calls) == 3


@pytest.mark.parametrize("width", [1, 7])
def test_removes_short_substrings_with_duplicate_rows_and_null_ids(
    corpus, as_if_huge, width
):
    rng = random.Random(width)
    rows = [
        (i % 50 or None, "".join(rng.choices("abcé", k=rng.randrange(60))))
        for i in range(80)
    ]
    assert_removal_matches_reference(corpus, [*rows, *[rows[1]] * 40, (99, "Z")], width)


def test_aqe_splits_skewed_partitions_in_every_join(spark, corpus, as_if_huge):
    rows = [
        (doc_id, prose(doc_id if doc_id % 3 else "copied", 150))
        for doc_id in range(900)
    ]
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    with configured(spark, skew_join_conf):
        result_df = repeats.remove_duplicate_substrings(corpus(*rows)).selectExpr(
            "doc_id", "length(kept) = 0"
        )
        assert_rows(result_df, [(doc_id, doc_id % 3 == 0) for doc_id, _ in rows])
        assert (
            len(
                re.findall(
                    r"^\(\d+\) ShuffledHashJoin\(skew=true\)",
                    physical_plan(result_df),
                    re.MULTILINE,
                )
            )
            == 3
        )


def test_empty_corpus_returns_no_rows(corpus):
    assert repeats.remove_duplicate_substrings(corpus()).isEmpty()
