"""Jobs that run each operator on a directory of Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from stormledger.llm.mixing import mix_sources
from stormledger.llm.packing import pack_sequences, explode_chunks
from stormledger.llm.pii import PATTERN_KINDS, find_pii, fit_pii_model
from stormledger.llm.quality import score_quality
from stormledger.llm.repeats import remove_duplicate_substrings
from stormledger.llm.simhash import near_duplicate_groups
from stormledger.llm.suffix_tree import SuffixTree
from stormledger.llm.tables import (
    LABEL_FOLDS,
    default_tokenizer_file,
    is_held_out,
    read_corpus_table,
    read_training_labels,
)
from stormledger.llm.toxicity import THRESHOLD, ToxicityModel
from stormledger.llm.vector_search import find_nearest_neighbours, quantize

TEXT_FOLDS = 5
MIN_WORDS = 50
QUERY_SAMPLE_INTERVAL = 100


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest that cover only the regex matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def serialize_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(docs, fit_pii_model(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id",
        is_held_out(LABEL_FOLDS).alias("held_out"),
        model.score().alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mix by temperature sampling over sources, with one row per document occurrence."""
    mix = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mix.select(
        "document.doc_id", *(column for column in mix.columns if column != "document")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained on four fifths of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tree = SuffixTree.fit(docs.filter(~is_held_out(TEXT_FOLDS)))
    return tree.score(docs).select(
        "doc_id",
        is_held_out(TEXT_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as `kept` if the label model rates them good, unless they are very short or mostly repetition."""
    scored = score_quality(read_corpus_table(spark, data_dir, "documents"))
    fails_base_checks = (col("n_words") < MIN_WORDS) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        fails_base_checks.alias("base_failed"),
        (~fails_base_checks & col("is_good")).alias("kept"),
        "quality",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by inner product for every hundredth embedding, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk's position and token ID checksum."""
    sequences = pack_sequences(
        read_corpus_table(spark, data_dir, "documents"), default_tokenizer_file()
    )
    chunks = explode_chunks(sequences).withColumn("ids_crc32", crc32("ids"))
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return each document's removal counts and output digest."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
