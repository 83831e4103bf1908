import pytest

from tests.llm.corpora import make_corpus, write_corpus_tables


@pytest.fixture
def corpus(spark):
    """Return a factory that builds a corpus DataFrame from (doc_id, text) rows.

    The DataFrame includes extra columns whose names collide with the operators' internal columns.
    """
    return lambda *rows: make_corpus(spark, rows)


@pytest.fixture
def corpus_folder(tmp_path_factory):
    """Return a factory that writes corpus tables, given as lists of rows, to a new temporary directory."""
    return lambda **tables: write_corpus_tables(
        tmp_path_factory.mktemp("corpus"), tables
    )
