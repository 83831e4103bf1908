"""Fault tolerance tests. Any executor can be lost, so results must not depend on executor-local state."""

import random

import pytest

from stormledger.llm import queries
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, write_corpus_tables

JOBS = (
    queries.simhash_groups,
    queries.temperature_mix,
    queries.language_model_scores,
    queries.top_inner_products,
    queries.packed_pieces,
    queries.repeated_passage_removal,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(i % 40, 50)} {prose(i % 7, 50)}" for i in range(60)),
    ]
    tables = {
        "documents": [
            (doc_id, text, "web" if doc_id % 5 else None)
            for doc_id, text in enumerate(texts)
        ],
        "embeddings": [
            (vec_id, [rng.gauss(0, 0.3) for _ in range(8)]) for vec_id in range(300)
        ],
    }
    return write_corpus_tables(tmp_path_factory.mktemp("corpus"), tables)


@pytest.mark.parametrize("job", JOBS)
def test_recomputes_same_result_after_shuffle_and_cache_loss(spark, folder, job):
    result_df = job(spark, folder)
    expected = to_sorted_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert expected
    assert_rows(result_df, expected)
