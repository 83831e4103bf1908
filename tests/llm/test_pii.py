"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from stormledger.llm import semi_crf
from stormledger.llm.pii import find_pii, mask_pii, find_pattern_spans
from stormledger.llm.pii_examples import generate_synthetic_examples
from stormledger.llm.queries import personal_data_spans
from stormledger.llm.semi_crf import Lattice, SemiCrf, Span
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose


def passes_luhn(match):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    total = sum(
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and total % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def jumble(seed):
    parts = [*"@..-- +(_a9é😀\n٣", "1.", "25.", "256", "007", "a@b.c", "1.2.3.4"]
    parts += ["4111 1111 1111 1111", "+1 555 0100 22"]
    return "".join(random.Random(seed).choices(parts, k=25))


@pytest.fixture(scope="module")
def model():
    return SemiCrf.fit(generate_synthetic_examples())


def test_linear_time_search_matches_reference_regexes():
    for seed in range(5000):
        assert find_pattern_spans(jumble(seed)) == reference_spans(jumble(seed))
    assert find_pattern_spans(
        f"{'a' * 300_000} {'0' * 300_000}.1.1.1 {'7' * 300_000}"
    ) == [("ip", 300_001, 600_007)]


def test_report_includes_all_regex_spans_and_adds_model_spans(spark, corpus_folder):
    clean_texts = [*EDGE_CASE_TEXTS, *(prose(seed, 100) for seed in range(50))]
    texts = [
        *clean_texts,
        *map(jumble, range(40)),
        f"{prose('long', 100_000)} 😀 jo@example.org",
        "Ask Dr. Ana Velko today.",
    ]
    report_rows = sorted(
        personal_data_spans(spark, corpus_folder(documents=enumerate(texts))).collect()
    )
    for row, text in zip(report_rows, texts, strict=True):
        expected_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
    assert not any(row.spans for row in report_rows[: len(clean_texts)])
    assert report_rows[-1].spans == "name:8:17"


def test_span_precision_and_recall_on_held_out_lines(model):
    lines, annotations = zip(*generate_synthetic_examples(500, seed=1))
    predictions = model.find(lines)
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predictions, annotations)
    )
    assert true_positives > 0.97 * max(
        sum(map(len, predictions)), sum(map(len, annotations))
    )


def test_marginals_and_decoding_match_brute_force(model):
    rng, line = np.random.default_rng(1), "a 1 2 b 3"
    small_model = SemiCrf(
        ("x", "y"),
        rng.normal(0, 0.3, (len(model.weights), 2)),
        rng.normal(0, 1, (2, 2)),
    )
    lattice = Lattice([line])
    scores = lattice.scores(small_model.weights)

    def enumerate_labellings(min_start, prev_kind):
        yield 0.0, []
        for (i, kind), score in np.ndenumerate(scores):
            if lattice.first[i] >= min_start:
                transition_score = (
                    small_model.transitions[prev_kind, kind]
                    if lattice.first[i] == min_start
                    else 0.0
                )
                for suffix_score, segments in enumerate_labellings(
                    lattice.last[i] + 1, kind
                ):
                    yield score + transition_score + suffix_score, [
                        (i, kind),
                        *segments,
                    ]

    labellings = list(enumerate_labellings(0, None))
    marginals = np.zeros(scores.shape)
    normalizer = sum(math.exp(score) for score, _ in labellings)
    for score, segments in labellings:
        for segment in segments:
            marginals[segment] += math.exp(score) / normalizer
    assert small_model.expectations(lattice)[0] == pytest.approx(marginals)
    starts = lattice.starts[lattice.first]
    ends = lattice.ends[lattice.last]
    assert small_model.find([line]) == [
        [Span("xy"[kind], starts[i], ends[i]) for i, kind in max(labellings)[1]]
    ]


def test_chunked_scoring_matches_whole_line_scoring(model, monkeypatch):
    line = " ".join(text for text, _ in generate_synthetic_examples(60, seed=2))
    expected = model.find([line])
    monkeypatch.setattr(semi_crf, "_TOKENS_AT_ONCE", 25)
    assert model.find([line]) == expected and len(expected[0]) > 30


def test_masking_replaces_only_pii(model, corpus):
    clean_text = "Version 2.0 of the Acme Public License costs $12.50, order 4111111111111112.\nThe The The The The"
    cases = {
        "é😀 mail jo@example.org or jo at example dot org.": "é😀 mail [EMAIL] or [EMAIL].",
        "Hello\nmy name is Maria Tolvan and\ncall (555) 010-4477 now": "Hello\nmy name is [NAME] and\ncall [PHONE] now",
        "root@10.0.0.1 paid with 4111 1111 1111 1111": "[EMAIL] paid with [CARD]",
        **{text: text for text in (clean_text, *EDGE_CASE_TEXTS)},
    }
    assert_rows(
        corpus(*enumerate(cases)).select("text", mask_pii("text", model)),
        list(cases.items()),
    )


def test_masks_uppercase_and_non_latin_1_pii(model, corpus):
    docs_df = corpus(
        *enumerate(["Name: JOHN SMITH", "Dr. Łukasz Żak", "anna AT example DOT com"])
    )
    assert_rows(
        docs_df.select(mask_pii("text", model)),
        [("Name: [NAME]",), ("Dr. [NAME]",), ("[EMAIL]",)],
    )


def test_learns_annotated_examples_in_any_case_and_script(corpus):
    cases = [
        ("Name: {}", "JOHN SMITH", "name"),
        ("Dr. {}", "Łukasz Żak", "name"),
        ("пациент {}", "Иван Тестов", "name"),
        ("{} speaking", "Tolvan", "name"),
        ("{}", "anna AT example DOT com", "email"),
    ]
    annotated = [
        (fmt.format(value), [Span(kind, fmt.index("{"), fmt.index("{") + len(value))])
        for fmt, value, kind in cases
    ]
    trained_model = SemiCrf.fit([*generate_synthetic_examples(500), *annotated * 20])
    masked_df = corpus(*enumerate(line for line, _ in annotated)).select(
        mask_pii("text", trained_model)
    )
    assert_rows(
        masked_df, [(fmt.format(f"[{kind.upper()}]"),) for fmt, _, kind in cases]
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(model, corpus):
    pii_df = find_pii(corpus((1, "a@b.c"), (1, "a@b.c"), (None, None)), model)
    assert_rows(pii_df.selectExpr("doc_id", "size(spans)"), [(1, 1), (1, 1), (None, 0)])
    assert find_pii(corpus(), model).isEmpty()


def test_token_features_are_not_rehashed_per_segment(monkeypatch):
    hash_counts, original_hash = [], semi_crf._hash
    monkeypatch.setattr(
        semi_crf,
        "_hash",
        lambda salt, *parts: hash_counts.append(len(parts[0]))
        or original_hash(salt, *parts),
    )
    lattice = Lattice(["Some Words " * 200])
    assert sum(hash_counts) < 5 * len(lattice.first)


def test_token_offsets_are_correct_with_mixed_whitespace():
    lines = [" \tAb\u00a0\u2003 12,x  ", "", " " * 50_000, "Z\x00" + "y" * 99]
    lattice = Lattice(lines)
    tokens = [
        lines[i][start:end]
        for i, start, end in zip(lattice.line, lattice.starts, lattice.ends)
        if i >= 0
    ]
    assert tokens == ["Ab", "12", ",", "x", "Z", "\x00", "y" * 99]


def test_most_prose_candidates_are_pruned_before_scoring(model, monkeypatch):
    lines = [
        " ".join(f"{prose(20 * line_no + i, 12).capitalize()}." for i in range(20))
        for line_no in range(20)
    ]
    scored_counts, score_fn = [], Lattice.scores
    monkeypatch.setattr(
        Lattice,
        "scores",
        lambda self, weights: scored_counts.append(len(self.first))
        or score_fn(self, weights),
    )
    model.find(lines)
    assert sum(scored_counts) < len(Lattice(lines).first) / 4


@pytest.mark.parametrize("noise, floor", [(0, 0), (0, -6), (0.3, 0), (0.3, -6)])
def test_pruner_keeps_all_segments_above_score_threshold(model, noise, floor):
    weights = model.weights + np.random.default_rng(0).normal(
        0, noise, model.weights.shape
    ).astype(np.float32)
    lines = [
        *(line for line, _ in generate_synthetic_examples(300, seed=3)),
        *map(jumble, range(100)),
    ]

    def filter_segments(lattice):
        above_threshold = (lattice.scores(weights) > floor).any(axis=1)
        return list(zip(lattice.first[above_threshold], lattice.last[above_threshold]))

    assert (
        filter_segments(Lattice(lines, semi_crf._SegmentPruner(weights, floor)))
        == filter_segments(Lattice(lines))
        != []
    )


def test_tokenizing_distinct_words_matches_tokenizing_whole_lines():
    parts = [
        *"   \t\r\u00a0\u3000\x1f_.@(²½٣7İßǅΣ漢😀\u0301ª",
        "dot",
        "Dot",
        "ab",
        "AB",
        "12",
    ]
    lines = [
        "",
        " ",
        *("".join(random.Random(seed).choices(parts, k=20)) for seed in range(500)),
    ]
    tokenized = semi_crf._tokenize(pa.array(lines))
    expected_tokens = [
        (i, raw_token.lstrip())
        for i, line in enumerate(lines)
        for raw_token in semi_crf._pieces(line)
    ]
    assert [
        (i, lines[i][start:end]) for i, start, end in zip(*tokenized[:3]) if i >= 0
    ] == expected_tokens
    token_features = tokenized.vocabulary[tokenized.code[tokenized.line >= 0]]
    assert token_features.tolist() == [
        list(semi_crf._extract_token_features(token)) for _, token in expected_tokens
    ]


def test_spans_are_unaffected_by_batching_and_empty_lines(model, monkeypatch):
    lines = [
        "",
        *(line for line, _ in generate_synthetic_examples(40, seed=4)),
        " ",
        "",
    ] * 2
    unbatched_spans = [model.find([line])[0] for line in lines]
    monkeypatch.setattr(semi_crf, "_BYTES_AT_ONCE", 300)
    assert model.find(lines) == unbatched_spans and any(unbatched_spans)
    assert model.find([]) == []
