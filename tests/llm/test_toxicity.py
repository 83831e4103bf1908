"""Tests for toxicity scoring. The insults are synthetic nonsense words."""

import random
import zlib

import numpy as np
import pytest

from stormledger.llm.queries import toxicity_scores
from stormledger.llm.toxicity import ToxicityModel, drop_toxic
from stormledger.operators.reshape import create_literal_df
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, VOCABULARY, make_corpus, prose

# The last entry is a toxic bigram whose individual words are harmless.
INSULTS = ("grobnik", "Snarfle!", "zudwort", f"{VOCABULARY[20]} {VOCABULARY[30]}")


def document(seed, insults=()):
    rng = random.Random(seed)
    words = prose(seed, rng.randint(40, 200)).split(" ")
    for _ in range(2 + len(words) // 50 if insults else 0):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


LABELS = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(900)]
DOCUMENTS = [(doc_id, document(doc_id, INSULTS * toxic)) for doc_id, toxic in LABELS]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [LABELS[0], (1, None), (None, 1), (2, 7), (5000, 1)]
    labels_df = create_literal_df(
        spark, LABELS + edge_case_labels, "doc_id long, toxic int"
    )
    return ToxicityModel.fit(
        make_corpus(spark, [*DOCUMENTS, *[DOCUMENTS[0]] * 400]), labels_df
    )


def test_classifies_held_out_documents_without_label_leakage(spark, corpus_folder):
    documents = [*DOCUMENTS, *enumerate(EDGE_CASE_TEXTS, 1000)]
    corrupted_labels = [
        (doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in LABELS
    ]
    scored = toxicity_scores(
        spark, corpus_folder(documents=documents, labels=corrupted_labels)
    ).collect()
    assert {row.doc_id: row.held_out for row in scored} == {
        doc_id: is_held_out(doc_id) for doc_id, _ in documents
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert (
        np.mean(
            [
                row.predicted == dict(LABELS).get(row.doc_id, 0)
                for row in scored
                if row.held_out
            ]
        )
        > 0.99
    )
    assert not any(row.predicted for row in scored if row.doc_id >= 1000)


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    word_ids = np.arange(-1, len(model.models.words))
    assert len(model.models.pairs)
    for previous_id in word_ids:
        probs = np.exp(
            model.models.log_probabilities(
                np.full(len(word_ids), previous_id), word_ids
            )
        )
        assert probs.sum(axis=1) == pytest.approx([1, 1])


def test_detects_toxic_bigram_of_harmless_words(model, corpus):
    docs_df = corpus(
        (1, document("a", INSULTS[-1:])), (2, document("a", INSULTS[-1].split()))
    )
    assert_rows(drop_toxic(docs_df, model).select("doc_id"), [(2,)])


def test_learns_fixed_phrase_with_large_vocabulary(corpus, table):
    phrase = (f"{VOCABULARY[0]} blorfang",)
    # Each of these words has two distinct predecessors, so it has more contexts than the insult.
    words = [f"w{i}" for i in range(60_000)]
    filler_docs = [(1000, " ".join(words)), (1001, " ".join(reversed(words)))]
    docs_df = corpus(
        *((doc_id, document(doc_id, phrase * toxic)) for doc_id, toxic in LABELS),
        *filler_docs,
    )
    fitted = ToxicityModel.fit(
        docs_df, table("doc_id long, toxic int", *LABELS, (1000, 0), (1001, 0))
    )
    assert_rows(
        drop_toxic(
            corpus((1, document("a", phrase)), (2, document("a"))), fitted
        ).select("doc_id"),
        [(2,)],
    )
    assert {"blorfang", *words} <= set(fitted.models.words.to_pylist())


def test_drop_toxic_uses_full_text_and_is_length_invariant(model, corpus):
    clean = document("b")
    toxic = document("b", INSULTS)
    toxic_at_end = f"{prose('long', 100_000)} {'grobnik ' * 3000}"
    texts = [clean, f"{clean} " * 500, toxic, f"{toxic} " * 500, toxic_at_end]
    docs_df = corpus(*enumerate(texts, 1), (None, None), (1, clean))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id"), [(1,), (1,), (2,), (None,)])


def test_scores_are_zero_when_training_data_lacks_a_class(corpus, table):
    for docs_df in (corpus(*DOCUMENTS[:5]), corpus()):
        single_class_model = ToxicityModel.fit(
            docs_df, table("doc_id long, toxic int", (0, 1))
        )
        assert (
            to_sorted_rows(docs_df.select(single_class_model.score()))
            == [(0.0,)] * docs_df.count()
        )
