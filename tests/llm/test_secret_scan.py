"""Tests for secret scanning. All credentials are synthetic."""

import random
import string

import pytest
from pyspark.sql.functions import col, lit, when

from stormledger.llm.secret_scan import (
    SecretScanner,
    build_corpus_dictionary,
    find_candidates,
    with_features,
)
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, prose

DICTIONARY = ["your", "key", "here", "change", "later"]


def finding(number):
    """Build a (doc_id, text, path) row containing a secret if `number` is even, or a false positive otherwise.

    Each type of false positive differs from a secret in only its key name, value or path.
    """
    rng = random.Random(number)
    value = "".join(rng.choices(string.ascii_letters + string.digits, k=20))
    name = "password"
    path = "app/prod.env"
    if number % 6 == 1:
        name = "checksum"
    elif number % 6 == 3:
        value = "".join(rng.choices(DICTIONARY, k=9))[:20]
    elif number % 6 == 5:
        path = "docs/example.md"
    return number, f"{prose(number, 4)} {name} = {value} {prose(-number, 4)}", path


@pytest.fixture(scope="module")
def scanner(spark):
    candidates_df = find_candidates(make_corpus(spark, list(map(finding, range(600)))))
    label = when(col("doc_id") > 5, col("doc_id") % 2 == 0)
    return SecretScanner.fit(
        candidates_df.withColumn("is_secret", label), DICTIONARY, trees=20
    )


def test_separates_secrets_from_false_positives_on_held_out_data(scanner, corpus):
    predictions = scanner.judge(
        find_candidates(corpus(*map(finding, range(1000, 1300))))
    ).collect()
    assert len(predictions) == 300
    assert sum(row.is_secret == (row.doc_id % 2 == 0) for row in predictions) >= 297


def test_extracts_candidates_with_offsets_from_full_text(corpus):
    long_text = prose("long", 100_000)
    rows = [
        (1, 'é😀\napi_key = "s3cr3t!" and\nmore', "a/b"),
        (None, f"{long_text}\nAB12CD34EF56GH78"),
    ]
    candidates_df = find_candidates(
        corpus(*rows, rows[0], *enumerate(EDGE_CASE_TEXTS, 2), (99, "x" * 300_000))
    )
    first_row = (1, "a/b", 14, 21, "s3cr3t!", 'api_key = "', '" and')
    assert_rows(
        candidates_df,
        [
            first_row,
            first_row,
            (
                None,
                "",
                len(long_text) + 1,
                len(long_text) + 17,
                "AB12CD34EF56GH78",
                "",
                "",
            ),
        ],
    )


def test_extracts_assigned_values_without_truncation(corpus):
    cases = {
        "password=P@ssw0rd! next": "P@ssw0rd!",
        'password = "ab&9Xk2!q"': "ab&9Xk2!q",
        'secret: "Tr0ub4dor&3", next': "Tr0ub4dor&3",
        "phrase => 'one, two; three' next": "one, two; three",
        r'key = "a\"b"': r"a\"b",
        "pin := 4711;": "4711",
        'key = "never&closed': "never&closed",
    }
    candidates_df = find_candidates(corpus(*enumerate([*cases, 'key = ""'])))
    assert_rows(
        candidates_df.select("doc_id", "value"), list(enumerate(cases.values()))
    )


def test_finds_candidates_nested_in_other_values(corpus):
    cases = {
        "url=db://jo:p@ss&1@example.org/x": "p@ss&1",
        "https://example.org/?token=a1!b2&page=2": "a1!b2",
        "Server=x;Password=P@ss,w0rd;Port=1": "P@ss,w0rd",
        '{"n":1,"key":"a b:c"}': "a b:c",
        'note: "use AB12CD34EF56GH78 here"': "AB12CD34EF56GH78",
        "a=" * 3000: "a",
    }
    candidates = (
        find_candidates(corpus(*enumerate(cases))).select("doc_id", "value").collect()
    )
    assert set(enumerate(cases.values())) <= set(map(tuple, candidates))
    assert sum(len(row.value) for row in candidates) < 2 * sum(map(len, cases))


def test_computes_candidate_features(corpus):
    candidates_df = find_candidates(
        corpus((1, "so set dbPassword=yourKEY123 now", "etc/app.ini"))
    )
    row = with_features(candidates_df, DICTIONARY).first()
    assert (
        row.length,
        row.digit_share,
        row.capital_share,
        row.dictionary_coverage,
    ) == (10, 0.3, 0.3, 0.7)
    assert (row.class_changes, row.runs, row.odd_letter_pairs) == pytest.approx(
        (2 / 9, 2 / 9, 1 / 6)
    )
    assert (
        row.clues
        == "path:etc path:app path:ini before:password before:db before:set after:now sign:=".split()
    )


def test_dictionary_contains_most_frequent_alphabetic_words(corpus):
    docs_df = corpus(
        (1, "Two one two a a a x1y x1y x1y"), (2, "TWO one six"), (3, None)
    )
    assert build_corpus_dictionary(docs_df, 2) == ["two", "one"]


def test_empty_corpus_returns_empty_dictionary_and_no_findings(scanner, corpus):
    assert build_corpus_dictionary(corpus()) == []
    assert scanner.judge(find_candidates(corpus())).isEmpty()


def test_fit_requires_both_classes(corpus):
    with pytest.raises(ValueError, match="both"):
        SecretScanner.fit(
            find_candidates(corpus(finding(0))).withColumn("is_secret", lit(True)), []
        )
