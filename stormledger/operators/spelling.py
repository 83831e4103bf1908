"""Fuzzy clustering of names by single-character edits, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    min_by,
    octet_length,
    overlay,
    sequence,
    sha2,
    when,
)

from stormledger.functions.text import normalize_text
from stormledger.operators.components import connected_components
from stormledger.operators.joins import join_lookup
from stormledger.operators.ordering import with_row_number
from stormledger.operators.sizing import materialize, repartition_evenly

_DIGEST_LENGTH = 64


def cluster_spellings(
    df: DataFrame, scope_col: str, name_col: str, min_length: int = 5
) -> DataFrame:
    """Map each normalized `spelling` in a scope to its `standard_name`, with spelling and cluster row counts.

    Two spellings in a scope share an edge if both have at least `min_length` characters and their Levenshtein
    distance is 1. Each cluster is a connected component, named after its most frequent spelling.
    """
    counts = (
        df.dropna(subset=[scope_col, name_col])
        .groupBy(scope_col, name_col)
        .count()
        .select(scope_col, normalize_text(col(name_col)).alias("spelling"), "count")
        .filter(col("spelling") != "")
        .groupBy(scope_col, "spelling")
        .agg(F.sum("count").alias("spelling_rows"))
    )
    # More frequent spellings get lower node ids, so a cluster's minimum node is its standard name.
    nodes = materialize(
        repartition_evenly(
            with_row_number(
                counts, [], [desc("spelling_rows"), "spelling", scope_col], "node"
            )
        )
    )
    edges = _single_edit_edges(
        nodes.filter(length("spelling") >= min_length), scope_col
    )
    clustered = join_lookup(
        nodes, connected_components(edges, "node", "neighbour"), ["node"]
    )
    clustered = clustered.withColumn("root", coalesce("root", "node"))
    clusters = clustered.groupBy("root").agg(
        min_by("spelling", "node").alias("standard_name"),
        F.sum("spelling_rows").alias("group_rows"),
    )
    return join_lookup(clustered, clusters, ["root"]).select(
        scope_col, "spelling", "standard_name", "spelling_rows", "group_rows"
    )


def _single_edit_edges(nodes: DataFrame, scope_col: str) -> DataFrame:
    """Return enough edges to connect all spellings at edit distance 1.

    Each spelling is exploded into itself (position 0) and its single-character deletion variants. Spellings with
    the same variant at the same position differ by a substitution, and all link to their minimum node. A
    variant that equals a full spelling indicates a deletion. A window partition holds at most one spelling per
    position and alphabet character, regardless of table size.
    """
    position = col("position")
    spelling = col("spelling")
    variant = when(position == 0, spelling).otherwise(
        overlay(spelling, lit(""), position, lit(1))
    )
    variants = nodes.withColumn(
        "position", explode(sequence(lit(0), length(spelling)))
    ).select(scope_col, "node", "position", _hash_if_long(variant).alias("remainder"))
    deletion_match = F.max(when(position == 0, col("node"))).over(
        Window.partitionBy(scope_col, "remainder")
    )
    substitution_match = F.min("node").over(
        Window.partitionBy(scope_col, "remainder", "position")
    )
    return (
        variants.withColumn("whole", deletion_match)
        .withColumn("replaced", substitution_match)
        .select("node", explode(array("whole", "replaced")).alias("neighbour"))
        .filter(col("neighbour") != col("node"))
    )


def _hash_if_long(text: Column) -> Column:
    """Replace long text with its SHA-256 digest, so that shuffle size stays linear in spelling length."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
