"""Raking: weight a subset to match the population's marginal totals on several variables."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from stormledger.functions.numeric import ratio
from stormledger.operators.ordering import with_totals
from stormledger.operators.reshape import create_literal_df
from stormledger.operators.sizing import measure, materialize_parquet


def rake(
    cells: DataFrame, traits: Sequence[str], population: str, subset: str, passes: int
) -> DataFrame:
    """Return the cells that have subset rows, with a `weight` computed by iterative proportional fitting.

    `cells` is a contingency table with `population` and `subset` row counts per combination of `traits`. Rows
    in a cell always share a weight, so the iterations run on this table, whose size depends on the traits'
    cardinality rather than the row count. Trait values with no subset rows are skipped.

    Each adjustment runs as a Spark job, unless the table is small enough to be fitted on the driver.
    """
    sized_cells = measure(cells)
    if sized_cells.fits_one_task:
        return _rake_in_memory(sized_cells.table, traits, population, subset, passes)
    weighted_df = sized_cells.table.withColumn("weight", lit(1.0))
    weight = col("weight")
    for trait in list(traits) * passes:
        marginals_df = with_totals(
            weighted_df,
            [trait],
            {"_wanted": population, "_reached": weight * col(subset)},
        )
        scaled_weight = weight * coalesce(ratio("_wanted", "_reached"), lit(1.0))
        weighted_df = materialize_parquet(
            marginals_df.select(*cells.columns, scaled_weight.alias("weight"))
        )
    return weighted_df.filter(col(subset) > 0)


def _rake_in_memory(
    cells: DataFrame, traits: Sequence[str], population: str, subset: str, passes: int
) -> DataFrame:
    rows = cells.collect()
    population_counts = np.array([row[population] for row in rows], dtype=float)
    subset_counts = np.array([row[subset] for row in rows], dtype=float)
    trait_codes = [_factorize([row[trait] for row in rows]) for trait in traits]

    weights = np.ones(len(rows))
    for _ in range(passes):
        for codes in trait_codes:
            target_totals = np.bincount(codes, population_counts)
            weighted_totals = np.bincount(codes, weights * subset_counts)
            weights *= np.divide(
                target_totals,
                weighted_totals,
                out=np.ones(len(target_totals)),
                where=weighted_totals > 0,
            )[codes]

    weighted_rows = [
        (*row, weight) for row, weight in zip(rows, weights.tolist()) if row[subset]
    ]
    schema = StructType([*cells.schema, StructField("weight", DoubleType())])
    return create_literal_df(cells.sparkSession, weighted_rows, schema)


def _factorize(values: Sequence[object]) -> np.ndarray:
    codes: dict[object, int] = {}
    return np.array(
        [codes.setdefault(value, len(codes)) for value in values], dtype=np.intp
    )
