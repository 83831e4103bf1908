"""Feature preparation and partitioning for MLlib's tree learners."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, transform

from stormledger.functions.numeric import nan_to_null
from stormledger.operators.encoding import assemble_features
from stormledger.operators.ordering import with_row_keys
from stormledger.operators.sizing import materialize

FEATURES = "_features"
ROW_KEY = "row_id"

# MLlib rejects missing and infinite values. Trees only compare features with thresholds, so missing values can be
# replaced with a sentinel below the normal range, and infinities can be clamped.
_MISSING_SENTINEL = -1.0
_MAX_ABS_VALUE = 1e300

_SMALL_DATASET_TASKS = 8
_MAX_ROWS_PER_TASK = 1_000_000


def finite(value: Column) -> Column:
    """Replace null and NaN with a sentinel, and clamp the value to a finite range."""
    imputed = coalesce(nan_to_null(value), lit(_MISSING_SENTINEL))
    return least(greatest(imputed, lit(-_MAX_ABS_VALUE)), lit(_MAX_ABS_VALUE))


def finite_inputs(feature_cols: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of finite doubles."""
    return transform(assemble_features(feature_cols), finite)


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Return `finite_inputs` as a dense vector, which gives trees faster lookups than a sparse one."""
    return array_to_vector(finite_inputs(feature_cols))


def repartition_for_training(
    train: DataFrame, columns: Sequence[str], row_count: int, min_rows_per_task: int
) -> DataFrame:
    """Checkpoint the selected training columns in balanced partitions with a deterministic row order.

    Learners sample rows by partition and position. Both depend only on the data here, so the same data and seed give
    the same model on any cluster, even after an executor is lost. Rows are hash-partitioned by `ROW_KEY`, which is
    added first if missing.

    Learners also make hundreds of passes, so each task needs enough rows to justify its scheduling overhead. Sorting
    by flags and counts before continuous columns makes adjacent rows take the same branches, which is faster.
    """
    keyed_df = (
        train
        if ROW_KEY in train.columns
        else with_row_keys(train.select(*columns), ROW_KEY)
    )
    num_partitions = max(
        min(_SMALL_DATASET_TASKS, row_count // min_rows_per_task),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
        1,
    )
    examples = keyed_df.repartition(num_partitions, ROW_KEY).select(*columns)
    sort_cols = [
        name
        for name, dtype in sorted(
            examples.dtypes, key=lambda column: column[1] == "double"
        )
    ]
    return materialize(examples.sortWithinPartitions(*sort_cols))
