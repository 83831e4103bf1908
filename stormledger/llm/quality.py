"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are learned without labels.

Uses the Dawid-Skene (1979) label model, fitted by expectation-maximisation. Text metrics, votes and scores are
computed with built-in Spark functions only. The only shuffle is the aggregation that counts each vote pattern.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stormledger.operators.sizing import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3
_POSITION_BITS = 31

# Smoothing prior for each rule's accuracy, and its weight as a pseudocount of votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 2.0
# Each rule has three possible votes, so at most 531,441 vote patterns are collected to the driver.
_MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL predicates on the `compute_text_metrics` columns. Abstains if neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


def _build_ratio_rule(
    name: str, numerator: str, denominator: str, good: str, bad: str, min_words: int = 1
) -> Rule:
    ratio_sql = f"n_words >= {min_words} AND try_divide({numerator}, {denominator})"
    return Rule(name, f"{ratio_sql} {good}", f"{ratio_sql} {bad}")


RULES = (
    _build_ratio_rule("symbols", "n_symbols", "n_words", good="< 0.03", bad="> 0.1"),
    _build_ratio_rule(
        "alphanumerics",
        "n_alphanumerics",
        "word_chars",
        good="> 0.92",
        bad="< 0.88",
        min_words=10,
    ),
    _build_ratio_rule(
        "capitals", "n_capitals", "n_alphanumerics", good="< 0.15", bad="> 0.4"
    ),
    _build_ratio_rule(
        "exclamations", "n_exclamations", "n_words", good="< 0.05", bad="> 0.2"
    ),
    _build_ratio_rule(
        "word_length",
        "word_chars",
        "n_words",
        good="BETWEEN 3.5 AND 9",
        bad="NOT BETWEEN 3 AND 10",
    ),
    _build_ratio_rule(
        "sentences",
        "n_sentence_ends",
        "n_words",
        good="> 0.04",
        bad="< 0.02",
        min_words=50,
    ),
    _build_ratio_rule(
        "variety",
        "n_distinct_words",
        "pow(n_words, 0.85)",
        good="> 1.1",
        bad="< 0.7",
        min_words=20,
    ),
    _build_ratio_rule(
        "repeated_phrases", "n_repeat_words", "n_words", good="< 0.2", bad="> 0.5"
    ),
    _build_ratio_rule(
        "repeated_lines", "n_dup_lines", "n_lines", good="< 0.1", bad="> 0.3"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the prior for good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        num_rules: int,
        max_iter: int = 200,
    ) -> LabelModel:
        """Fit the model to the document count of each vote pattern.

        Posteriors start at 1 and are halved for each BAD vote, which determines which latent class is the good one.
        """
        posteriors = {votes: 0.5 ** votes.count(BAD) for votes in pattern_counts}
        for _ in range(max_iter):
            good_counts = {
                votes: count * posteriors[votes]
                for votes, count in pattern_counts.items()
            }
            bad_counts = {
                votes: count - good_counts[votes]
                for votes, count in pattern_counts.items()
            }
            model = cls(
                _smooth_accuracy(
                    sum(good_counts.values()), sum(pattern_counts.values())
                ),
                tuple(
                    _estimate_rule_accuracy(good_counts, rule_idx, GOOD)
                    for rule_idx in range(num_rules)
                ),
                tuple(
                    _estimate_rule_accuracy(bad_counts, rule_idx, BAD)
                    for rule_idx in range(num_rules)
                ),
            )
            prev_posteriors, posteriors = posteriors, {
                votes: model.chance(votes) for votes in pattern_counts
            }
            if all(
                abs(posteriors[votes] - prev_posteriors[votes]) < 1e-9
                for votes in pattern_counts
            ):
                break
        return model

    def evidence(self, rule_idx: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio of good to bad. Rules that are no better than random are ignored."""
        sensitivity = self.accuracy_on_good[rule_idx]
        specificity = self.accuracy_on_bad[rule_idx]
        if vote == ABSTAIN or sensitivity + specificity <= 1:
            return 0.0
        return math.log(
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    def chance(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_likelihood_ratio = sum(
            self.evidence(rule_idx, vote) for rule_idx, vote in enumerate(votes)
        )
        return 1 / (1 + (1 / self.good_share - 1) * math.exp(-log_likelihood_ratio))

    def posterior(self, votes: Column) -> Column:
        """Compute the same posterior as `chance` for a column of vote arrays."""
        log_likelihood_ratio = sum(
            lit([self.evidence(rule_idx, vote) for vote in (BAD, ABSTAIN, GOOD)])[
                votes[rule_idx] - BAD
            ]
            for rule_idx in range(len(self.accuracy_on_good))
        )
        return 1 / (1 + (1 / self.good_share - 1) * exp(-log_likelihood_ratio))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the `compute_text_metrics` columns plus the rules' `votes`, the posterior `quality`, and `is_good`.

    `is_good` is true when `quality` is at least `threshold`. Rule accuracies are fitted on all rows, and duplicate
    rows are each counted and returned. Every rule abstains on null or empty text, so its quality is the corpus's
    fraction of good documents. Null IDs are preserved, other columns are ignored, and empty input returns an empty
    result. Very long texts are not truncated.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"Give between 1 and {_MAX_RULES} rules.")
    votes_df = materialize(compute_text_metrics(docs)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in sorted(votes_df.groupBy("votes").count().collect())
    }
    model = LabelModel.fit(pattern_counts, len(rules))
    scored = votes_df.withColumn("quality", model.posterior(col("votes")))
    return scored.withColumn("is_good", col("quality") >= threshold)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts used by the quality rules for each row. Words are split on ASCII whitespace.

    `n_dup_lines` counts the non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered
    by any word trigram that occurs more than once in the text.
    """
    # Use a separate projection for each step, since an expression inside a lambda is evaluated once per element.
    tokenized = docs.select(
        "doc_id", coalesce("text", lit("")).alias("text")
    ).withColumns(
        {
            "words": array_remove(split("text", f"[{_WHITESPACE_CHARS}]"), ""),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
            ),
        }
    )
    with_hashes = tokenized.withColumn("hashed", _sorted_window_hashes(col("words")))
    with_candidates = with_hashes.withColumn(
        "spelt", _sorted_duplicate_candidates(col("words"), col("hashed"))
    )
    duplicates = _filter_adjacent_duplicates(
        col("spelt"), lambda window: window["spelling"]
    )
    covered_positions = transform(
        duplicates,
        lambda window: sequence(window["at"], window["at"] + _WINDOW_WORDS - 1),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(flatten(covered_positions))),
        "n_distinct_words": size(array_distinct("words")),
        "n_alphanumerics": _count_characters(r"[\p{L}\p{M}\p{N}]"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_exclamations": octet_length("text")
        - octet_length(replace("text", lit("!"))),
        "n_sentence_ends": regexp_count(
            "text", lit(r"[.?!。](?<![.?!].)(?![\p{Punct}&&[^\"')]])")
        ),
    }
    return with_candidates.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_characters(character_class: str) -> Column:
    return length("text") - length(regexp_replace("text", f"{character_class}+", ""))


def _sorted_window_hashes(words: Column) -> Column:
    """Return a sorted array of one long per window, with its hash in the high bits and its position in the low bits.

    Longs sort much faster than strings.
    """

    def pack_window(_: Column, position: Column) -> Column:
        digest = xxhash64(
            *(words[position + offset] for offset in range(_WINDOW_WORDS))
        )
        return shiftleft(digest, _POSITION_BITS).bitwiseOR(position.cast("long"))

    return sort_array(
        transform(array_repeat(lit(0), size(words) - _WINDOW_WORDS + 1), pack_window)
    )


def _sorted_duplicate_candidates(words: Column, window_hashes: Column) -> Column:
    """Return the few windows that share a hash, sorted by text so that collisions aren't mistaken for duplicates."""

    def unpack_window(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        window_text = concat_ws(
            " ", *(words[position + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(window_text.alias("spelling"), position.alias("at"))

    candidates = _filter_adjacent_duplicates(
        window_hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    return sort_array(transform(candidates, unpack_window))


def _filter_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    return F.filter(
        sorted_items,
        lambda item, i: key(item).isin(
            key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
        ),
    )


def _estimate_rule_accuracy(
    pattern_weights: Mapping[tuple[int, ...], float], rule_idx: int, correct_vote: int
) -> float:
    correct = sum(
        weight
        for votes, weight in pattern_weights.items()
        if votes[rule_idx] == correct_vote
    )
    return _smooth_accuracy(
        correct,
        sum(
            weight
            for votes, weight in pattern_weights.items()
            if votes[rule_idx] != ABSTAIN
        ),
    )


def _smooth_accuracy(correct: float, total: float) -> float:
    return (correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (total + _PRIOR_VOTES)
