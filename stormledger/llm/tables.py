"""Helpers for reading corpus tables, selecting holdout folds and locating the tokenizer file."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from stormledger.sources.files import Folder, require_path

LABEL_FOLDS = 3

_ROW_GROUP_MIB = 128


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, where `name` is `documents`, `labels` or `embeddings`.

    A small file may contain a single row group, which one task would read, so it is repartitioned for parallelism.
    """
    path = require_path(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(path)
    size_mib = Folder(spark, path).file_bytes() // 2**20
    return (
        df.repartition(min(size_mib, spark.sparkContext.defaultParallelism))
        if 1 < size_mib < _ROW_GROUP_MIB
        else df
    )


def is_held_out(n_folds: int) -> Column:
    """Return whether the row is in the holdout fold: `crc32(doc_id) % n_folds == 1`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of `labels`, which is about two thirds of the rows."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(LABEL_FOLDS)
    )


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file, using the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
