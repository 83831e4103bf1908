"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mask, mix and pack.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns,
regardless of their names, and empty input yields an empty result. See each operator's docstring for how it
handles nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, when

from stormledger.llm.mixing import mix_sources
from stormledger.llm.packing import pack_sequences, explode_chunks
from stormledger.llm.pii import fit_pii_model, mask_pii
from stormledger.llm.simhash import drop_near_duplicates
from stormledger.llm.tables import (
    default_tokenizer_file,
    read_corpus_table,
    read_training_labels,
)
from stormledger.llm.toxicity import ToxicityModel, drop_toxic
from stormledger.session import new_scratch_path


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Keep all rows unless both classes have labels."""
    return drop_toxic(
        docs, ToxicityModel.fit(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per SimHash cluster. Exact duplicates and texts with no words also cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars` for modified texts. No rows are dropped."""
    masked_text = mask_pii("text", fit_pii_model(docs))
    updated_cols = {"text": masked_text}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = when(
            masked_text != docs["text"], length(masked_text)
        ).otherwise(docs["n_chars"])
    return docs.withColumns(updated_cols)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, upsample small ones, and sort the rows into training order.

    A document sampled twice appears as two identical rows, one epoch apart.
    """
    return mix_sources(docs).orderBy("position").select("document.*")


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row per chunk with its position and `ids`."""
    chunks_df = explode_chunks(pack_sequences(docs, default_tokenizer_file()))
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", balance_sources),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
