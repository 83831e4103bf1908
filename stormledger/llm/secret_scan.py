"""Secret scanning: broad regex patterns extract candidates, and a random forest filters out false positives.

A candidate is any value assigned with `=` or `:`, and any long token that mixes letters with digits or cases. The
classifier's features are the candidate's length, character sequence statistics, coverage by the corpus dictionary,
document path, and surrounding words (based on Saha et al., 2020).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    xxhash64,
)

from stormledger.llm.batches import split_words, slice_text_batches, sanitize_text
from stormledger.operators.sizing import materialize

_ASSIGNMENT_OPERATOR = r"(?:=>|[=:](?![=>]))[ \t]*"
_QUOTED = "|".join(rf"{quote}((?:[^{quote}\\\n]|\\.)+){quote}" for quote in "\"'`")
_NEXT_FIELD = r"""[,;&?]["']?[\w.-]+["']?[=:]"""
_TOKEN_CHAR = r"[A-Za-z0-9_+/-]"
# Each pattern is matched separately so that a long match does not hide candidates nested inside it.
_CANDIDATE_PATTERNS = (
    # A complete value, up to its closing quote or the next whitespace.
    re.compile(rf"""{_ASSIGNMENT_OPERATOR}(?:{_QUOTED}|["'`]?(\S*[^\s"'`,;]))"""),
    # A single delimited field, as in a URL query string, a connection string or compact JSON.
    re.compile(
        rf"""{_ASSIGNMENT_OPERATOR}(?:{_QUOTED}|["'`]?((?:(?!{_NEXT_FIELD})[^\s"'`=:])+(?<![,;])(?:=+(?![^\s,;&]))?))"""
    ),
    # The password in a URL.
    re.compile(r"://[^\s/:]*:([^\s/]+)@"),
    re.compile(
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{12}})(?={_TOKEN_CHAR}*?(?:[0-9]|[a-z][A-Z]|[A-Z]{{20}}))"
        rf"({_TOKEN_CHAR}+(?:\.{_TOKEN_CHAR}{{12,}})*(?:=+(?![^\s,;]))?)"
    ),
)
# Matches every text that contains a candidate, and runs much faster in Arrow than the full patterns.
_PREFILTER_PATTERN = r"[=:0-9]|[a-z][A-Z]|[A-Z]{20}"

_CONTEXT_CHARS = 48
_NEIGHBOURS = 3
_SHORTEST_WORD, _LONGEST_WORD = 3, 24
_FINDINGS_PER_TASK = 20_000
_NUMERIC_FEATURES = (
    *("length", "entropy", "digit_share", "capital_share", "symbol_share"),
    *("class_changes", "runs", "odd_letter_pairs", "dictionary_coverage"),
)


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Scan full texts and return one row per candidate: `doc_id`, `path`, `start`, `end`, `value`, `before`, `after`.

    A quoted value ends at its closing quote on the same line. Any other value ends at whitespace, excluding a trailing
    comma, semicolon or quote. Fields and tokens within a value are candidates too, so candidates may overlap.

    Offsets are in code points, with an exclusive end. `before` and `after` hold context from the same line.
    A null text has no candidates, and a null path becomes an empty string. Duplicate rows yield duplicate candidates,
    and null ids are preserved. Other columns are ignored, and empty input returns an empty result.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            batch = batch.filter(
                pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
            )
            texts = enumerate(batch["text"].to_pylist())
            if candidates := [
                (row, *candidate)
                for row, text in texts
                for candidate in _extract_candidates(text)
            ]:
                row_indices, *columns = map(list, zip(*candidates))
                doc_metadata = batch.select(["doc_id", "path"]).take(row_indices)
                names = ["doc_id", "path", "start", "end", "value", "before", "after"]
                yield pa.record_batch(
                    [*doc_metadata.columns, *map(pa.array, columns)], names
                )

    texts_df = docs.select(
        col("doc_id").cast("long"),
        coalesce(path, lit("")).alias("path"),
        sanitize_text(),
    )
    return texts_df.mapInArrow(
        scan_batches,
        "doc_id long, path string, start long, end long, value string, before string, after string",
    )


def build_corpus_dictionary(docs: DataFrame, size: int = 20_000) -> list[str]:
    """Return the `size` most frequent lowercased words of 3 to 24 letters across all texts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, counts = pc.value_counts(
                split_words(pc.ascii_lower(batch["text"]))[0]
            ).flatten()
            is_eligible = pc.match_substring_regex(
                words, f"^[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}$"
            )
            yield pa.record_batch({"word": words, "count": counts}).filter(is_eligible)

    counts_df = docs.select(sanitize_text()).mapInArrow(
        count_words, "word string, count long"
    )
    top_words_df = (
        counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "word")
        .limit(size)
    )
    return [row.word for row in top_words_df.collect()]


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest pipeline and the dictionary used to compute candidate features."""

    forest: PipelineModel
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_findings: int = 100_000,
        trees: int = 50,
        max_depth: int = 20,
        seed: int = 42,
    ) -> SecretScanner:
        """Train on rows from `find_candidates` labelled with a boolean `is_secret` column.

        Unlabelled and duplicate rows are dropped. Up to `max_findings` of the remaining rows are sampled by hash.
        """
        columns = ["path", "value", "before", "after", "is_secret"]
        labelled_df = (
            findings.select(*columns).dropna(subset=["value", "is_secret"]).distinct()
        )
        sample_df = materialize(
            labelled_df.orderBy(xxhash64(*columns), *columns).limit(max_findings)
        )
        label_counts = dict(sample_df.groupBy("is_secret").count().collect())
        if len(label_counts) < 2:
            raise ValueError("The findings must include both secrets and false alarms.")
        num_tasks = math.ceil(sum(label_counts.values()) / _FINDINGS_PER_TASK)
        partitioned_df = (
            sample_df.repartition(num_tasks, *columns).sortWithinPartitions(*columns)
            if num_tasks > 1
            else sample_df
        )
        train_df = materialize(
            with_features(partitioned_df, dictionary).withColumn(
                "label", col("is_secret").cast("int")
            )
        )
        stages = [
            CountVectorizer(
                inputCol="clues", outputCol="clue_flags", vocabSize=200, binary=True
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, "clue_flags"], outputCol="features"
            ),
            RandomForestClassifier(
                numTrees=trees,
                maxDepth=max_depth,
                featureSubsetStrategy="onethird",
                seed=seed,
            ),
        ]
        return cls(Pipeline(stages=stages).fit(train_df), dictionary)

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score rows from `find_candidates`, adding `probability` and `is_secret` (`probability >= threshold`)."""
        predictions_df = self.forest.transform(
            with_features(candidates, self.dictionary)
        )
        scored_df = predictions_df.select(
            *candidates.columns, vector_to_array("probability")[1].alias("probability")
        )
        return scored_df.withColumn("is_secret", col("probability") >= threshold)


def with_features(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add numeric features for each `value`, and a `clues` column of tokens from its path and surrounding text."""

    def featurize_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = _Lexicon(dictionary)
        for values in batches:
            feature_rows = [
                _compute_numeric_features(value, lexicon)
                for value in values.to_pylist()
            ]
            yield pa.array(
                feature_rows, pa.struct(dict.fromkeys(_NUMERIC_FEATURES, pa.float64()))
            )

    features = arrow_udf(
        featurize_values, ", ".join(f"{name} double" for name in _NUMERIC_FEATURES)
    )("value")
    context_tokens = concat(
        _prefix_words("path", _words("path")),
        _prefix_words("before", F.slice(reverse(_words("before")), 1, _NEIGHBOURS)),
        _prefix_words("after", F.slice(_words("after"), 1, _NEIGHBOURS)),
        array(
            concat_ws(
                ":", lit("sign"), regexp_extract("before", r"""([=:]?)\s*["']?$""", 1)
            )
        ),
    )
    return (
        candidates.withColumns({"measures": features, "clues": context_tokens})
        .select("*", "measures.*")
        .drop("measures")
    )


class _Lexicon:
    def __init__(self, words: Sequence[str]) -> None:
        self.letter_pairs = {pair for word in words for pair in pairwise(word)}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in words:
            self._automaton.add_word(word)
        self._automaton.make_automaton()

    def covered(self, text: str) -> int:
        """Count the characters covered by at least one dictionary word."""
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        return len(
            {i for last, length in matches for i in range(last - length + 1, last + 1)}
        )


def _extract_candidates(text: str) -> Iterator[tuple[int, int, str, str, str]]:
    spans = {
        match.span(match.lastindex)
        for pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    }
    for start, end in sorted(spans):
        before = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
        yield start, end, text[start:end], before, text[
            end : end + _CONTEXT_CHARS
        ].partition("\n")[0]


def _compute_numeric_features(value: str, lexicon: _Lexicon) -> tuple[float, ...]:
    """Return feature values in `_NUMERIC_FEATURES` order.

    `runs` is the fraction of adjacent character pairs that repeat or increment, as in xxx or 123.
    """
    num_chars = max(len(value), 1)
    num_pairs = max(len(value) - 1, 1)
    lowered = value.lower()
    char_classes = [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "-"
        for c in value
    ]
    letter_pairs = [
        pair for pair in pairwise(lowered) if pair[0].isalpha() and pair[1].isalpha()
    ]
    return (
        float(len(value)),
        -sum(
            count / num_chars * math.log2(count / num_chars)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / num_chars for char_class in "9A-"),
        sum(prev != curr for prev, curr in pairwise(char_classes)) / num_pairs,
        sum(0 <= ord(curr) - ord(prev) <= 1 for prev, curr in pairwise(value))
        / num_pairs,
        sum(pair not in lexicon.letter_pairs for pair in letter_pairs)
        / max(len(letter_pairs), 1),
        lexicon.covered(lowered) / max(len(lowered), 1),
    )


def _words(column: str) -> Column:
    camel_case_split = regexp_replace(
        coalesce(column, lit("")), "([a-z])([A-Z])", "$1 $2"
    )
    return regexp_extract_all(lower(camel_case_split), lit(r"\p{L}{2,}"), 0)


def _prefix_words(prefix: str, words: Column) -> Column:
    return transform(words, lambda word: concat(lit(f"{prefix}:"), word))
