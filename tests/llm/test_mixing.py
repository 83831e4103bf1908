import math
from collections import Counter

import numpy as np
import pytest

from stormledger.llm.mixing import choose_exponent, mix_sources
from stormledger.llm.queries import temperature_mix
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, split_words

SOURCES = ["web"] * 14 + ["books"] * 4 + ["code", None]
ROWS = [(i, prose(i, 5 + i % 37), SOURCES[i % 20]) for i in range(3000)]
MAX_DOC_LENGTH = 42


def normalized_entropy(weights):
    probs = np.array(weights) / sum(weights)
    return -(probs * np.log(probs)).sum() / math.log(len(probs))


def test_bisection_reaches_target_entropy_or_stops_at_max_epochs():
    sizes = np.array([10.0, 1000.0])
    source_counts = np.array([3.0, 1.0])
    all_sizes = np.array([10, 10, 10, 1000])
    assert normalized_entropy(
        all_sizes ** choose_exponent(sizes, source_counts, 0.9, 100, 1)
    ) == pytest.approx(0.9)
    weights = all_sizes ** choose_exponent(sizes, source_counts, 0.9, 3, 1)
    assert weights[0] / weights.sum() * 1030 / 10 == pytest.approx(3)
    assert choose_exponent(sizes, source_counts, 0.05, 3, 1) == 1


def test_each_source_meets_token_budget_with_balanced_epochs(corpus, any_size):
    mixed_df = mix_sources(
        corpus(*ROWS), 0.95, max_epochs=5, budget_share=0.9, block_tokens=500
    )
    samples = (
        mixed_df.withColumn("document", mixed_df["document.doc_id"])
        .orderBy("position")
        .collect()
    )
    weights = {row.source: row.weight for row in samples}
    sample_counts = Counter(row.document for row in samples)
    budget = 0.9 * sum(len(split_words(text)) + 1 for _, text, _ in ROWS)
    assert sum(weights.values()) == pytest.approx(1) and normalized_entropy(
        list(weights.values())
    ) == pytest.approx(0.95)
    for source, weight in weights.items():
        rows = [row for row in samples if row.source == source]
        assert sum(row.tokens for row in rows) == pytest.approx(
            weight * budget, abs=MAX_DOC_LENGTH / 2 + 1
        )
        assert sum(row.tokens for row in rows if row.position < 0.5) == pytest.approx(
            weight * budget / 2, rel=0.45
        )
        assert (
            np.ptp(
                [
                    sample_counts[doc_id]
                    for doc_id, _, doc_source in ROWS
                    if doc_source == source
                ]
            )
            <= 1
        )
        assert [row.epoch for row in rows] == sorted(row.epoch for row in rows)


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(corpus):
    def collect_mix(docs_df, seed):
        return to_sorted_rows(
            mix_sources(docs_df, seed=seed).select(
                "document.doc_id", "epoch", "position"
            )
        )

    baseline = collect_mix(corpus(*ROWS[:400]), 1)
    assert (
        baseline
        == collect_mix(corpus(*reversed(ROWS[:400])).repartition(3), 1)
        != collect_mix(corpus(*ROWS[:400]), 2)
    )


def test_single_source_is_not_resampled(spark, corpus_folder):
    texts = [*EDGE_CASE_TEXTS, prose("long", 100_000)]
    rows = [
        *((i, text, None) for i, text in enumerate(texts)),
        *[(None, "same", None)] * 30,
    ]
    mixed_df = temperature_mix(spark, corpus_folder(documents=rows))
    assert_rows(
        mixed_df.select("doc_id", "tokens", "epoch"),
        [(i, len(split_words(text)) + 1, 0) for i, text, _ in rows],
    )


def test_empty_corpus_returns_empty_mix(corpus):
    assert mix_sources(corpus()).isEmpty()


def test_rejects_budget_exceeding_max_epochs(corpus):
    with pytest.raises(ValueError, match="budget"):
        mix_sources(corpus(), max_epochs=2, budget_share=3)
