"""End-to-end tests for the corpus pipeline. The toxic text and the email address are synthetic."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from stormledger.llm.packing import ID_BYTES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    with_clashing_columns,
    write_corpus_tables,
)
from tests.llm.test_toxicity import DOCUMENTS, LABELS

LETTER = f"{prose('letter', 60)} Write to jo@example.org now."
TEXTS = [
    *DOCUMENTS,
    *enumerate(EDGE_CASE_TEXTS, 1000),
    *((doc_id, DOCUMENTS[1][1].replace("ka", "KA")) for doc_id in range(2000, 2400)),
    *[(3000, LETTER)] * 3,
    (None, prose("long", 30_000)),
]
ROWS = [
    (doc_id, text, "web" if (doc_id or 1) % 10 else None, text and len(text) or None)
    for doc_id, text in TEXTS
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_corpus_tables(
        tmp_path_factory.mktemp("corpus"), {"documents": ROWS, "labels": LABELS}
    )


@pytest.fixture(scope="module")
def after(spark, folder, tmp_path_factory):
    """Run the pipeline on a corpus with colliding column names and return the output rows by stage name."""
    docs_df = with_clashing_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    stage_outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        path = str(tmp_path_factory.mktemp(name) / "rows")
        stage(spark, docs_df, folder).write.parquet(path)
        docs_df = spark.read.parquet(path)
        stage_outputs[name] = docs_df.toArrow().to_pylist()
    return stage_outputs


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_toxicity_stage_drops_only_toxic_documents(after):
    assert ids(after["toxicity"]) == Counter(
        doc_id for doc_id, _ in TEXTS if (doc_id, 1) not in LABELS
    )


def test_near_dedup_keeps_one_document_per_group(after):
    duplicate_ids = {1001, 1002, *range(2000, 2400)}
    assert ids(after["simhash_near_dedup"]) == Counter(
        set(ids(after["toxicity"])) - duplicate_ids
    )


def test_masking_changes_only_documents_with_pii(after):
    expected = {row["doc_id"]: row for row in after["simhash_near_dedup"]}
    masked_text = re.sub(r"\S+@\S+", "[EMAIL]", LETTER)
    expected[3000] = expected[3000] | {"text": masked_text, "n_chars": len(masked_text)}
    assert {row["doc_id"]: row for row in after["pii"]} == expected


def test_mixing_upsamples_minority_source_and_downsamples_majority_source(after):
    input_counts, mixed_counts = (
        Counter(row["source"] for row in after[stage]) for stage in ("pii", "mixing")
    )
    assert (
        mixed_counts[None] == 2 * input_counts[None]
        and mixed_counts["web"] < input_counts["web"]
    )


def test_every_sampled_document_is_fully_packed(after):
    packed_counts = Counter()
    for chunk in after["packing"]:
        assert len(chunk["ids"]) == chunk["length"] * ID_BYTES
        packed_counts[chunk["doc_id"]] += chunk["length"] / chunk["doc_tokens"]
    assert packed_counts == pytest.approx(ids(after["mixing"]))


def test_empty_corpus_passes_through_all_stages(spark, corpus_folder):
    packed_df = corpus_pipeline.run(spark, corpus_folder(documents=[], labels=[]))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
