import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest

from stormledger.llm import suffix_tree
from stormledger.llm.queries import language_model_scores
from stormledger.llm.suffix_tree import SuffixTree
from stormledger.session import shared_folder
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, split_words

END = "\n"


def tokens_of(text):
    return [*split_words(text, lower=True), END]


def with_idioms(seed):
    """Generate text in which the word after "of the" depends on the word before it."""
    rng = random.Random(seed)
    idioms = ["King of the hill", "top of the morning", "of course"]
    return " ".join(
        f"{prose((seed, part), 6)} {rng.choice(idioms)}" for part in range(6)
    )


class ReferenceSuffixTree:
    def __init__(self, texts, min_count=3):
        self.words = Counter()
        self.after = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            self.words.update(tokens)
            for context, word in self.steps(tokens):
                for length in range(1, len(context) + 1):
                    self.after[context[-length:]][word] += 1
        self.total = self.words.total()
        self.least = min_count
        self.own_words = cache(self.own_words)

    @staticmethod
    def steps(tokens):
        history = [END, *tokens]
        return [
            (tuple(history[max(i - 2, 0) : i + 1]), word)
            for i, word in enumerate(tokens)
        ]

    def own_words(self, context):
        """Return the probabilities of a retained context's frequent words and the backoff weight for all others."""
        n = self.after[context].total()
        frequent = {
            word: count
            for word, count in self.after[context].items()
            if count >= self.least
        }
        parent_probs = {word: self.chance(context[1:], word) for word in frequent}
        cells = [
            *zip(frequent.values(), parent_probs.values()),
            (n - sum(frequent.values()), 1 - sum(parent_probs.values())),
        ]
        divergence = sum(
            count * math.log(count / n / prob) for count, prob in cells if count
        )
        if not frequent or divergence <= len(frequent) * math.log(self.total) / 2:
            return {}, 1.0
        probs = {
            word: (count - 0.75 + 0.75 * len(frequent) * parent_probs[word]) / n
            for word, count in frequent.items()
        }
        return probs, (1 - sum(probs.values())) / (1 - sum(parent_probs.values()))

    def chance(self, context, word):
        if not context:
            return (self.words[word] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))
        probs, backoff_weight = self.own_words(context)
        return probs.get(word) or backoff_weight * self.chance(context[1:], word)

    def scores(self, text):
        ngrams = self.steps(tokens_of(text))
        base_score = math.fsum(math.log10(self.chance((), word)) for _, word in ngrams)
        return base_score, math.fsum(
            math.log10(self.chance(*ngram)) for ngram in ngrams
        )


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, corpus_folder
):
    texts = dict(
        enumerate(
            [
                *map(with_idioms, range(300)),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                prose("long", 40_000),
            ]
        )
    )
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    reference = ReferenceSuffixTree(
        text for i, text in texts.items() if not held_out[i]
    )
    in_vocab = {
        i: [word in reference.words for word in tokens_of(text)]
        for i, text in texts.items()
    }
    actual = (
        language_model_scores(spark, corpus_folder(documents=texts.items()))
        .drop("perplexity")
        .toArrow()
    )
    assert_rows(
        actual,
        [
            (
                i,
                held_out[i],
                len(in_vocab[i]),
                sum(in_vocab[i]),
                reference.total,
                *reference.scores(texts[i]),
            )
            for i in texts
        ],
    )
    assert all(
        row["score"] > row["base_score"]
        for row in actual.to_pylist()
        if row["held_out"] and row["doc_id"] < 300
    )


def test_min_count_applies_to_global_ngram_counts(corpus, as_if_huge):
    rows = [(i % 90 or None, with_idioms(i % 150)) for i in range(400)]
    min_count = math.ceil(1e-3 * sum(len(tokens_of(text)) for _, text in rows))
    reference = ReferenceSuffixTree((text for _, text in rows), min_count=min_count)
    scored_df = SuffixTree.fit(corpus(*rows), min_count=min_count).score(corpus(*rows))
    assert_rows(
        scored_df.select("doc_id", "base_score", "score"),
        [(i, *reference.scores(text)) for i, text in rows],
    )


def test_learns_phrase_seen_three_times_in_a_million_tokens(corpus):
    texts = [*["la " * 10_000] * 100, *["king of the hill"] * 3]
    base_score, score = ReferenceSuffixTree(texts).scores(texts[-1])
    scored_df = SuffixTree.fit(corpus(*enumerate(texts))).score(corpus((1, texts[-1])))
    assert_rows(scored_df.select("base_score", "score"), [(base_score, score)])
    assert score > base_score + 15


def test_scores_do_not_depend_on_hot_words_slices_or_shards(
    corpus, as_if_huge, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_HOT_WORDS", 2)
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_SHARD", 30)
    monkeypatch.setattr(suffix_tree, "_SLICE_BYTES", 2000)
    rows = list(enumerate([*map(with_idioms, range(200)), *EDGE_CASE_TEXTS * 3]))
    reference = ReferenceSuffixTree(text for _, text in rows[20:])
    scored_df = SuffixTree.fit(corpus(*rows[20:])).score(
        corpus(*rows).repartition(3, "doc_id")
    )
    assert_rows(
        scored_df.select("doc_id", "base_score", "score"),
        [(i, *reference.scores(text)) for i, text in rows],
    )


def test_oversized_shard_aggregates_duplicate_windows(monkeypatch):
    monkeypatch.setattr(suffix_tree, "_TOKENS_PER_SHARD", 1)
    block = suffix_tree._serialize_block(np.array([[1, -(2**62)], [2, 2], [1, 4]]))
    assert suffix_tree._merge_windows([block] * 4).tolist() == [
        [1, -(2**62)],
        [2, 2],
        [4, 16],
    ]


@pytest.mark.parametrize(
    "context", [(), ("the",), ("of", "the"), ("king", "of", "the"), (END,)]
)
def test_probabilities_sum_to_one_and_use_long_contexts(context):
    tree = ReferenceSuffixTree(map(with_idioms, range(100)))
    assert sum(
        tree.chance(context, word) for word in [*tree.words, "unseen"]
    ) == pytest.approx(1)
    assert (tree.chance(context, "hill") > 0.9) == (len(context) == 3)


def test_fit_and_score_handle_empty_tables(corpus):
    tree = SuffixTree.fit(corpus())
    assert tree.score(corpus()).isEmpty()
    assert_rows(tree.score(corpus((1, "some text"))), [(1, 3, 0, 0.0, 0.0)])


def test_block_serialization_round_trips_int64_and_compresses_repeated_hashes():
    extremes = np.array(
        [[0, 1, 2**24 - 2, 2**24 - 1], [2**24, -1, -(2**63), 2**63 - 1]]
    )
    rng = np.random.default_rng(0)
    mixed = rng.choice(
        np.append(np.arange(200), rng.integers(-(2**63), 2**63, 50)), (4, 5000)
    )
    for rows in (extremes, extremes.T, extremes[:1, :2], extremes[:, :0], mixed):
        assert np.array_equal(
            suffix_tree._deserialize_block(suffix_tree._serialize_block(rows)), rows
        )
    assert len(suffix_tree._serialize_block(mixed)) < 2 * mixed.size


def test_fit_leaves_only_word_tables_on_disk(spark, table):
    def list_success_markers():
        return set(Path(shared_folder(spark)).glob("stormledger-*/**/_SUCCESS"))

    markers_before = list_success_markers()
    docs_df = table("doc_id long, text string", (1, "a b c " * 50))
    tree = SuffixTree.fit(docs_df)
    assert len(list_success_markers() - markers_before) == 2
    (row,) = tree.score(docs_df).collect()
    assert row.score > row.base_score
