"""PII detection and masking using validated regex patterns, plus a semi-Markov CRF for what they miss.

Patterns detect email addresses, IPv4 addresses, card numbers and international phone numbers. The model adds obfuscated
and local formats of those, as well as names, street addresses, national IDs, bank accounts and dates of birth. Pattern
spans are always kept, and model spans are added only if they don't overlap a pattern span.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, length, split, xxhash64

from stormledger.llm.batches import lengths_to_offsets, apply_text_udf, sanitize_text
from stormledger.llm.pii_examples import generate_synthetic_examples
from stormledger.llm.semi_crf import CUE_PATTERN, Example, SemiCrf, Span, luhn_sum

PATTERN_KINDS = ("email", "ip", "card", "phone")

_SLICE_BYTES = 2**20
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def fit_pii_model(
    docs: DataFrame,
    annotated_examples: Sequence[Example] = (),
    max_corpus_lines: int = 300,
    max_line_chars: int = 300,
) -> SemiCrf:
    """Train the PII model on synthetic examples, `annotated_examples`, and corpus lines labelled by the patterns.

    The corpus lines adapt the model to this corpus's PII and non-PII number formats. Up to `max_corpus_lines` are
    sampled by hash from the distinct lines that contain a digit or `@` and are no longer than `max_line_chars`.
    """
    candidate_docs = docs.filter(col("text").rlike("[0-9@]")).select(sanitize_text())
    lines = candidate_docs.select(explode(split("text", "\n")).alias("line"))
    candidate_lines = lines.filter(
        (length("line") <= max_line_chars) & col("line").rlike("[0-9@]")
    ).distinct()
    sampled_rows = (
        candidate_lines.orderBy(xxhash64("line"), "line")
        .limit(max_corpus_lines)
        .collect()
    )
    corpus_examples = [
        (line, _merge_spans(find_pattern_spans(line))) for (line,) in sampled_rows
    ]
    return SemiCrf.fit(
        [*generate_synthetic_examples(), *annotated_examples, *corpus_examples]
    )


def find_pii(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for each row.

    Each span is a struct of `kind`, `start`, `end` (exclusive) and `by_pattern`, with offsets in code points. Spans
    are sorted by kind (pattern kinds first), then by start. Spans from different patterns may overlap. Null or empty
    text has no spans. Rows are processed independently, so duplicate rows and null IDs are preserved. Other columns
    are ignored, and empty input returns an empty result. Very long lines are not truncated.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans_by_text(texts, model)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_TYPE
        )

    return_type = (
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    return docs.select(
        "doc_id",
        apply_text_udf(detect_batch, return_type, "text", _SLICE_BYTES).alias("spans"),
    )


def mask_pii(text: Column | str, model: SemiCrf) -> Column:
    """Replace each span detected by `find_pii` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder. Null text and text without PII are returned unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans_by_text(texts, model)
        masked = [
            (
                _mask_spans(texts[row].as_py(), spans_by_row[row])
                if row in spans_by_row
                else None
            )
            for row in range(len(texts))
        ]
        return pa.array(masked, pa.string())

    return coalesce(apply_text_udf(mask_batch, "string", text, _SLICE_BYTES), text)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind, excluding those that fail validation."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Scanning outward from each `@` keeps the runtime linear, even on very long words."""
    prev_end = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = match.start()
        while start > prev_end and text[start - 1] in _EMAIL_LOCAL_CHARS:
            start -= 1
        if start < match.start():
            prev_end = match.end()
            yield Span("email", start, prev_end)


def _is_ip(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = "".join(filter(str.isdigit, match))
    return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _find_spans_by_text(
    texts: pa.Array, model: SemiCrf
) -> dict[int, list[tuple[str, int, int, bool]]]:
    """Return PII spans keyed by row index.

    Spans never cross a line break and always contain a cue, so only lines matching `CUE_PATTERN` are searched.
    """
    split_texts = pc.split_pattern(texts, "\n")
    all_lines = split_texts.flatten()
    row_bounds = split_texts.offsets.to_numpy()
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(all_lines, CUE_PATTERN).to_numpy(zero_copy_only=False)
    )
    rows = np.searchsorted(row_bounds, candidate_indices, side="right") - 1
    line_starts = lengths_to_offsets(pc.utf8_length(all_lines).to_numpy() + 1)
    offsets = line_starts[candidate_indices] - line_starts[row_bounds[rows]]

    lines = all_lines.take(candidate_indices)
    may_match = pc.match_substring_regex(lines, "[0-9@]").to_pylist()
    spans_by_row: dict[int, list[tuple[str, int, int, bool]]] = {}
    for i, (row, offset, model_spans) in enumerate(
        zip(rows.tolist(), offsets.tolist(), model.find(lines))
    ):
        pattern_spans = find_pattern_spans(lines[i].as_py()) if may_match[i] else []
        for spans, by_pattern in (
            (pattern_spans, True),
            (_drop_overlapping_spans(model_spans, pattern_spans), False),
        ):
            for kind, start, end in spans:
                spans_by_row.setdefault(row, []).append(
                    (kind, offset + start, offset + end, by_pattern)
                )
    kinds = [*PATTERN_KINDS, *model.kinds]
    return {
        row: sorted(spans, key=lambda span: (kinds.index(span[0]), span[1]))
        for row, spans in spans_by_row.items()
    }


def _drop_overlapping_spans(
    spans: list[Span], priority_spans: list[Span]
) -> list[Span]:
    if not (spans and priority_spans):
        return spans
    _, starts, ends = zip(*_merge_spans(priority_spans))
    num_started = np.searchsorted(starts, [span.end for span in spans])
    num_ended = np.searchsorted(ends, [span.start for span in spans], side="right")
    return [
        span
        for span, num_overlaps in zip(spans, num_started - num_ended)
        if not num_overlaps
    ]


def _merge_spans(spans: Sequence[Span]) -> list[Span]:
    """Sort spans by position and merge overlapping ones, keeping the first span's kind."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, prev_end = [], 0
    for kind, start, end in _merge_spans([Span(*span[:3]) for span in spans]):
        parts += [text[prev_end:start], f"[{kind.upper()}]"]
        prev_end = end
    return "".join(parts) + text[prev_end:]
