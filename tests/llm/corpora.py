"""Synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from stormledger.operators.reshape import create_literal_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "vé", "or", "pli", "nu", "ßa", "de")
VOCABULARY = [
    first + second + suffix
    for first in SYLLABLES
    for second in SYLLABLES
    for suffix in ("", *SYLLABLES[:4])
]

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "digest",
        "group",
        "root",
        "fingerprint",
        "score",
        "label",
        "spans",
        "words",
        "key",
        "tokens",
        "epoch",
    ),
    *(
        "draw",
        "document",
        "weight",
        "position",
        "count",
        "_salt",
        "ids",
        "value",
        "path",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "Two  WORDS\n",
        "non breaking space\x85here\x1c!",
    ),
    *("ÀÉ İstanbul 😀 emoji 中文", "nul\x00byte END end"),
)

_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


def prose(seed: object, num_words: int) -> str:
    """Generate sentences and paragraphs with Zipf-like word frequencies."""
    rng = random.Random(str(seed))
    words = rng.choices(
        VOCABULARY, [1 / (rank + 5) for rank in range(len(VOCABULARY))], k=num_words
    )
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0] for word in words
    )
    return re.sub(
        r"(?:^|(?<=\.\s))[a-z]",
        lambda match: match[0].upper(),
        text.rstrip(" ,.\n") + ".",
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    normalized = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(create_map(lit(name), lit(1)).alias(name) for name in CLASHING_COLUMNS)
    )


def make_corpus(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a corpus DataFrame from (doc_id, text) or (doc_id, text, source) rows and add `CLASHING_COLUMNS`."""
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id long, text string, source string")
    )


def write_corpus_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, rows in tables.items():
        records = [dict(zip(_SCHEMAS[name].names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, _SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
