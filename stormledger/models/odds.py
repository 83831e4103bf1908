"""Odds ratios of binary features from a ridge-penalised logistic regression."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.numeric import is_binary
from stormledger.models.inputs import FEATURES, feature_vector
from stormledger.operators.reshape import create_literal_df
from stormledger.operators.sizing import materialize

_SCHEMA = "term string, odds_ratio double, n bigint"


def odds_ratios(
    df: DataFrame, flag_cols: Sequence[str], label: str, penalty: float
) -> DataFrame:
    """Return each flag's odds ratio for `label`, holding the other flags fixed.

    The fit minimises the mean log loss plus `penalty` times the squared coefficients, over the `n` rows in
    which all values are 0 or 1. Those rows are scanned once and counted per combination, and the optimiser
    iterates over the counts. The result is empty unless both classes are present.
    """
    columns = [label, *flag_cols]
    counts_df = materialize(
        df.filter(reduce(operator.and_, map(is_binary, columns)))
        .groupBy(*columns)
        .count()
    )
    row_count, has_both_classes = counts_df.agg(
        F.sum("count"), F.min(label) < F.max(label)
    ).first()
    if not has_both_classes:
        return create_literal_df(df.sparkSession, [], _SCHEMA)
    learner = LogisticRegression(
        featuresCol=FEATURES,
        labelCol=label,
        weightCol="count",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-12,
        maxIter=1000,
    )
    model = learner.fit(counts_df.withColumn(FEATURES, feature_vector(flag_cols)))
    coefs = {
        "intercept": model.intercept,
        **dict(zip(flag_cols, model.coefficients.toArray())),
    }
    return create_literal_df(
        df.sparkSession,
        [(term, math.exp(coef), row_count) for term, coef in coefs.items()],
        _SCHEMA,
    )
