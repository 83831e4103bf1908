import random
import re
from collections import Counter

import pytest

from stormledger.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, score_quality
from stormledger.llm.queries import quality_verdicts
from tests.compare import assert_rows, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, split_words


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def corrupt_text(text, mode):
    """Return a synthetic low-quality version of `text` using one of four corruption modes."""
    words = text.split()
    return [
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * 70 + text[:200],
    ][mode]


def test_counts_match_reference_implementation(spark, corpus_folder):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices(["a", "b", "é#", " ", " ", "\n", "\r", "<😀>"], k=size))
        for size in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        "a a a a",
        "a b c a b c",
        "x\n\nx\n \n \nx ",
        prose("long", 150_000),
        "ha " * 50_000,
    ]
    result_df = quality_verdicts(spark, corpus_folder(documents=enumerate(texts)))
    assert_rows(
        result_df.drop("kept", "quality"),
        [(i, *reference_counts(text)) for i, text in enumerate(texts)],
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_separates_corrupted_from_clean_text_without_labels_or_python_udfs(corpus):
    texts = [prose(seed, 80 + seed) for seed in range(240)]
    rows = [
        (doc_id, corrupt_text(text, doc_id % 4) if doc_id < 40 else text)
        for doc_id, text in enumerate(texts)
    ]
    scored_df = score_quality(corpus(*rows))
    assert_rows(
        scored_df.select("doc_id", "is_good"),
        [(doc_id, doc_id >= 40) for doc_id, _ in rows],
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(scored_df))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(2)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.6)

    def sample_votes(true_label):
        return tuple(
            (
                ABSTAIN
                if rng.random() < 0.3
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        )

    model = LabelModel.fit(
        Counter(
            sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(40_000)
        ),
        5,
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        accuracies * 2, abs=0.03
    )
    assert (
        model.chance((GOOD, ABSTAIN, ABSTAIN, BAD, BAD))
        > 0.5
        > model.chance((BAD, ABSTAIN, ABSTAIN, GOOD, GOOD))
    )


def test_rules_abstain_on_empty_text_and_duplicate_rows_are_preserved(corpus):
    scored_rows = score_quality(corpus((None, None), (1, ""), (1, ""))).collect()
    assert Counter(row.doc_id for row in scored_rows) == {None: 1, 1: 2}
    assert {vote for row in scored_rows for vote in row.votes} == {ABSTAIN}
    assert score_quality(corpus()).isEmpty()
