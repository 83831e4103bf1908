"""Toxicity scoring with two Kneser-Ney bigram models, for toxic and ordinary text (Kneser and Ney, 1995).

A text's margin is its per-token log-likelihood under the toxic model minus that under the ordinary model. A logistic
function maps the margin to a score. If estimated independently, the two models would differ by chance on every rare
n-gram, and that noise would outweigh a few slurs in a long text. An n-gram therefore gets class-specific probabilities
only if its counts discriminate between the classes. All others back off to continuation counts shared by both classes.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    log,
    when,
    xxhash64,
)

from stormledger.llm.batches import (
    split_words_with_end_token,
    lookup_word_indices,
    from_buffers,
    apply_text_udf,
    slice_text_batches,
    to_buffers,
    sanitize_text,
)
from stormledger.operators.joins import join_lookup
from stormledger.operators.reshape import union_all
from stormledger.operators.sizing import materialize

ORDINARY, TOXIC = CLASSES = (0, 1)
THRESHOLD = 0.7

_DISCOUNT = 0.75
_MIN_CLASS_RATIO = 4.0
_SEPARATORS = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)), np.uint8
)


@dataclass(frozen=True)
class ClassLanguageModels:
    """Both language models in backoff form, stored as natural logarithms with one row per class.

    `unigrams` and `backoffs` have one column per word, plus a final column for out-of-vocabulary words. `pairs` holds
    the keys of the word pairs that have an entry in `bigrams`.
    """

    words: pa.Array
    unigrams: np.ndarray
    backoffs: np.ndarray
    pairs: np.ndarray
    bigrams: np.ndarray

    def log_probabilities(self, previous: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return log P(word | previous) per class. Both arguments are indices into `words`, or -1 if unknown."""
        log_probs = self.backoffs[:, previous] + self.unigrams[:, word]
        bigram_idx = pd.Index(self.pairs).get_indexer(_bigram_keys(previous, word))
        log_probs[:, bigram_idx >= 0] = self.bigrams[:, bigram_idx[bigram_idx >= 0]]
        return log_probs

    def log_likelihoods(self, text: Column | str) -> Column:
        """Return a struct of the text's mean per-token log probability under the `ordinary` and `toxic` models."""

        def compute(texts: pa.Array) -> pa.Array:
            tokens, offsets = _tokenize(texts)
            token_ids = lookup_word_indices(tokens, self.words)
            sums = np.add.reduceat(
                self.log_probabilities(np.roll(token_ids, 1), token_ids),
                offsets[:-1],
                axis=1,
            )
            return pa.StructArray.from_arrays(
                list(sums / np.diff(offsets)), ["ordinary", "toxic"]
            )

        return apply_text_udf(compute, "ordinary double, toxic double", text)


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the linear coefficients that map their margin to log odds."""

    models: ClassLanguageModels
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_docs_per_class: int = 5000
    ) -> ToxicityModel:
        """Fit on the documents whose `toxic` value in `labels` is 0 or 1, using text as the only feature.

        Up to `max_docs_per_class` ids per class are sampled by hash. The models store every word in the sample and
        every discriminative bigram. Null and other labels are ignored, and an id with both labels counts as toxic.
        If either class has no examples, every score is 0.
        """
        doc_labels = (
            labels.where(col("toxic").isin(*CLASSES))
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("label"))
        )
        doc_labels = materialize(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        sampled_labels = union_all(
            doc_labels.where(col("label") == label)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_docs_per_class)
            for label in CLASSES
        )
        examples = materialize(
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select("doc_id", col("label").cast("int"), sanitize_text())
        )
        models = _fit_class_models(examples)

        class_sizes = dict(doc_labels.groupBy("label").count().collect())
        if len(class_sizes) < len(CLASSES):
            return cls(models, 0.0, -math.inf)
        scored = examples.select(
            "doc_id", "label", _margin(models.log_likelihoods("text")).alias("margin")
        )
        margins = (
            scored.groupBy("doc_id", "label")
            .agg(F.max("margin").alias("margin"))
            .toArrow()
            .sort_by("doc_id")
        )
        sizes = np.array([class_sizes[label] for label in CLASSES])
        return cls(
            models,
            *_calibrate(
                margins["margin"].to_numpy(), margins["label"].to_numpy(), sizes
            ),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text of any length is toxic. Null or empty text is scored as one end token."""
        return 1 / (
            1
            + exp(
                -self.intercept
                - self.slope * _margin(self.models.log_likelihoods(text))
            )
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score strictly below `threshold`, with all columns unchanged.

    The score depends only on a row's full `text`, so duplicates are kept or dropped together and nulls in other
    columns have no effect. Empty input gives an empty result.
    """
    return docs.where(model.score() < threshold)


def _margin(log_likelihoods: Column) -> Column:
    return log_likelihoods["toxic"] - log_likelihoods["ordinary"]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split into lowercase words without ASCII punctuation. A text's first word has an end token as its context."""
    data, offsets = to_buffers(pc.utf8_lower(texts))
    return split_words_with_end_token(
        from_buffers(_PUNCTUATION_TO_SPACE[data], offsets, pa.string())
    )


def _bigram_keys(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (previous << 32) + word


def _extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        tokens, offsets = _tokenize(batch["text"])
        prev_idx = np.roll(np.arange(len(tokens)), 1)
        prev2_idx = np.roll(prev_idx, 1)
        prev2_idx[offsets[:-1]] = prev_idx[offsets[:-1]]
        labels = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
        yield pa.record_batch(
            {
                "label": labels,
                "before": tokens.take(prev2_idx),
                "previous": tokens.take(prev_idx),
                "word": tokens,
            }
        )


def _aggregate_per_class(name: str, expr_template: str) -> list[Column]:
    return [
        expr(expr_template.format(label)).alias(f"{name}_{label}") for label in CLASSES
    ]


def _to_class_matrix(table: pa.Table, name: str) -> np.ndarray:
    return np.stack(
        [table[f"{name}_{label}"].fill_null(0).to_numpy() for label in CLASSES]
    ).astype(float)


def _g_statistic(totals: Sequence[float]) -> Column:
    """Return the G statistic of an n-gram's per-class `contexts` counts, or null if it is not discriminative.

    An n-gram is discriminative if it is at least four times as frequent in one class and G passes the Bayesian
    information criterion. Contexts are its distinct preceding words, so duplicate texts add no weight.
    """
    ordinary, toxic = context_counts = [col(f"contexts_{label}") for label in CLASSES]
    totals = [max(float(total), 1.0) for total in totals]
    statistic = 2 * sum(
        when(
            count > 0, count * log(count / (ordinary + toxic) * sum(totals) / total)
        ).otherwise(0.0)
        for count, total in zip(context_counts, totals)
    )
    rates = [count / total for count, total in zip(context_counts, totals)]
    meets_min_ratio = greatest(*rates) >= _MIN_CLASS_RATIO * least(*rates)
    return when(meets_min_ratio & (statistic > math.log(sum(totals))), statistic)


def _fit_class_models(examples: DataFrame) -> ClassLanguageModels:
    bigram_counts = materialize(
        examples.select("label", "text")
        .mapInArrow(
            _extract_trigrams, "label int, before string, previous string, word string"
        )
        .groupBy("before", "previous", "word")
        .agg(*_aggregate_per_class("count", "count_if(label = {})"))
        .groupBy("previous", "word")
        .agg(
            *_aggregate_per_class("count", "sum(count_{})"),
            *_aggregate_per_class("contexts", "count_if(count_{} > 0)"),
        )
    )
    continuation_counts = materialize(
        bigram_counts.groupBy("word").agg(
            *_aggregate_per_class("contexts", "count_if(count_{} > 0)"),
            *_aggregate_per_class("triples", "sum(contexts_{})"),
        )
    )
    totals = continuation_counts.agg(
        *_aggregate_per_class("words", "count_if(contexts_{} > 0)"),
        *_aggregate_per_class("pairs", "sum(contexts_{})"),
        *_aggregate_per_class("triples", "sum(triples_{})"),
    ).toArrow()
    word_types, bigram_types, trigram_types = (
        _to_class_matrix(totals, name) for name in ("words", "pairs", "triples")
    )

    vocabulary = (
        continuation_counts.withColumn("evidence", _g_statistic(bigram_types.ravel()))
        .toArrow()
        .sort_by("word")
    )
    discriminative_bigrams = materialize(
        bigram_counts.where(isnotnull(_g_statistic(trigram_types.ravel())))
    )
    history_counts = (
        bigram_counts.join(
            broadcast(discriminative_bigrams.select("previous")),
            "previous",
            "left_semi",
        )
        .groupBy("previous")
        .agg(
            *_aggregate_per_class("history", "sum(count_{})"),
            *_aggregate_per_class("followers", "count_if(count_{} > 0)"),
        )
    )
    unigrams = _unigram_probabilities(vocabulary, word_types, bigram_types)
    bigrams = join_lookup(
        discriminative_bigrams, history_counts, ["previous"]
    ).toArrow()
    return _build_bigram_models(vocabulary["word"].combine_chunks(), unigrams, bigrams)


def _apply_absolute_discounting(
    counts: np.ndarray,
    total: np.ndarray,
    num_types: np.ndarray,
    lower_order: np.ndarray,
) -> np.ndarray:
    """Discount the counts and redistribute the freed mass by `lower_order`, which is used as is where `total` is 0."""
    smoothed = (
        np.maximum(counts - _DISCOUNT, 0) + _DISCOUNT * num_types * lower_order
    ) / np.maximum(total, 1)
    return np.where(total > 0, smoothed, lower_order)


def _unigram_probabilities(
    vocabulary: pa.Table, word_types: np.ndarray, bigram_types: np.ndarray
) -> np.ndarray:
    context_counts = _to_class_matrix(vocabulary, "contexts")
    shared_probs = (context_counts.sum(axis=0) - _DISCOUNT) / max(bigram_types.sum(), 1)
    shared_probs = np.append(shared_probs, 1 - shared_probs.sum())
    discriminative_idx = np.flatnonzero(vocabulary["evidence"].is_valid().to_numpy())
    class_probs = _apply_absolute_discounting(
        context_counts[:, discriminative_idx],
        bigram_types,
        word_types,
        shared_probs[discriminative_idx],
    )
    probabilities = np.outer(
        (1 - class_probs.sum(axis=1)) / (1 - shared_probs[discriminative_idx].sum()),
        shared_probs,
    )
    probabilities[:, discriminative_idx] = class_probs
    return probabilities


def _build_bigram_models(
    words: pa.Array, unigrams: np.ndarray, bigrams: pa.Table
) -> ClassLanguageModels:
    bigrams = bigrams.sort_by([("previous", "ascending"), ("word", "ascending")])
    previous, word = (
        lookup_word_indices(bigrams[name].combine_chunks(), words)
        for name in ("previous", "word")
    )
    bigram_probs = _apply_absolute_discounting(
        *(
            _to_class_matrix(bigrams, name)
            for name in ("count", "history", "followers")
        ),
        unigrams[:, word],
    )

    def compute_remaining_mass(probabilities: np.ndarray) -> np.ndarray:
        return 1 - np.stack(
            [np.bincount(previous, row, len(words) + 1) for row in probabilities]
        )

    backoffs = compute_remaining_mass(bigram_probs) / compute_remaining_mass(
        unigrams[:, word]
    )
    return ClassLanguageModels(
        words,
        np.log(unigrams),
        np.log(backoffs),
        _bigram_keys(previous, word),
        np.log(bigram_probs),
    )


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float]:
    """Fit a slope and intercept by Platt scaling (1999), reweighting the sample to the original class sizes."""
    sample_sizes = np.bincount(labels, minlength=len(CLASSES))
    weights = (class_sizes / sample_sizes / class_sizes.sum())[labels]
    targets = np.where(
        labels == TOXIC,
        (sample_sizes[TOXIC] + 1) / (sample_sizes[TOXIC] + 2),
        1 / (sample_sizes[ORDINARY] + 2),
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(100):
        probabilities = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
        )
        step = np.linalg.lstsq(
            hessian, features.T @ (weights * (targets - probabilities)), rcond=None
        )[0]
        next_coefs = next(
            (
                coefs + step / 2**n
                for n in range(20)
                if loss(coefs + step / 2**n) < loss(coefs) - 1e-12
            ),
            None,
        )
        if next_coefs is None:
            break
        coefs = next_coefs
    return float(coefs[0]), float(coefs[1])
