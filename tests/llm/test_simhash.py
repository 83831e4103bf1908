import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stormledger.llm.queries import simhash_groups
from stormledger.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, split_words


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def perturb_text(text, seed):
    words = text.split(" ")
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_all_pairs_comparison(spark, corpus_folder):
    edit_chain = [prose("chain", 400)]
    for seed in range(60):
        edit_chain.append(perturb_text(edit_chain[-1], seed))
    unrelated = [prose(seed, 30) for seed in range(40)]
    texts = dict(
        enumerate(
            [
                *unrelated,
                *EDGE_CASE_TEXTS,
                *edit_chain,
                *[unrelated[7].upper()] * 50,
                prose("long", 200_000),
            ]
        )
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    root_ids = reference_connected_components(texts, edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root_id]).bit_count() > 4
        for doc_id, root_id in root_ids.items()
    )
    groups_df = simhash_groups(spark, corpus_folder(documents=texts.items()))
    assert_rows(
        groups_df,
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", root_ids[doc_id])
            for doc_id in texts
        ],
    )


@pytest.mark.parametrize("fingerprints", [1, 10**5, 10**11])
def test_any_four_bit_flips_leave_at_least_one_block_key_unchanged(fingerprints):
    masks = build_block_masks(4, fingerprints)
    rng = random.Random(1)
    assert all(2 ** (mask % 2**64).bit_count() >= fingerprints / 4 for mask in masks)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_splitting_skewed_bucket_preserves_components_without_emitting_all_pairs(
    table, as_if_huge, monkeypatch
):
    monkeypatch.setattr("stormledger.llm.simhash._PAIRS_OF_A_SMALL_TILE", 500)
    rng = random.Random(2)
    fingerprints = {
        -(2**62) ^ sum(1 << bit for bit in rng.sample(range(24), rng.randint(0, 9)))
        for _ in range(900)
    }
    all_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4
    ]
    edges = to_sorted_rows(
        link_fingerprints(table("fingerprint long", *zip(fingerprints)), tile_size=40)
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, all_edges)
    assert len(edges) < len(all_edges) / 3


def test_grouping_preserves_null_ids_and_duplicate_rows(corpus):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    groups_df = near_duplicate_groups(
        corpus((5, text_a), (5, text_a), (None, text_a), (None, text_b), (5, text_c))
    )
    assert_rows(
        groups_df.drop("fingerprint"), [(5, 5), (5, 5), (None, 5), (None, None), (5, 5)]
    )


def test_dedup_keeps_exactly_one_row_per_group(corpus, any_size):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    duplicates = [(9, text_a)] * 40 + [(7, f"{text_a} ")] * 30 + [(None, text_a)]
    docs_df = corpus(*duplicates, (None, text_b), (7, text_c), (3, None), (4, ""))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(7, f"{text_a} "), (None, text_b), (7, text_c), (3, None)],
    )


def test_empty_corpus_returns_no_groups(corpus):
    assert near_duplicate_groups(corpus()).isEmpty()
