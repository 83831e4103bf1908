"""A class-balanced random forest for binary classification."""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, first, isnotnull, lit

from stormledger.functions.numeric import flag
from stormledger.models.growing import Cells, grow_trees
from stormledger.models.inputs import FEATURES, feature_vector, repartition_for_training
from stormledger.operators.encoding import map_to_literals
from stormledger.operators.ordering import sort_report
from stormledger.operators.reshape import create_literal_df
from stormledger.operators.sizing import collect_at_most
from stormledger.session import new_scratch_path
from stormledger.sources.files import Folder

_MAX_CLASSES = 100
_MIN_ROWS_PER_TASK = 400
# With 100 trees, MLlib reads about 1.6 kB per row from its cache on every pass.
_MOST_CACHED_ROWS = 1_000_000
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def predicted_class(probability_col: str) -> Column:
    """Return 1 where the probability of class 1 exceeds 0.5, otherwise 0."""
    return flag(col(probability_col) > 0.5)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split considers sqrt(n) of the n features."""

    trees: int = 100
    depth: int = 10
    seed: int = 42


@dataclass(frozen=True)
class TrainingSet:
    """Training data reusable across forests: formatted for MLlib, or aggregated to counts if too large to cache."""

    examples: DataFrame | Cells
    inputs: Sequence[str]
    label: str

    @classmethod
    def of(
        cls,
        train: DataFrame | TrainingSet,
        feature_cols: Sequence[str],
        label: str,
        class_sizes: Mapping[Hashable, int] | None = None,
    ) -> TrainingSet:
        """Build a training set from the rows with a non-null `label`, or validate and return an existing one."""
        if isinstance(train, TrainingSet):
            if (train.inputs, train.label) != (tuple(feature_cols), label):
                raise ValueError(
                    "The training set was prepared for other inputs or another label."
                )
            return train
        labelled = train.filter(isnotnull(label))
        if class_sizes is None:
            class_sizes = dict(
                collect_at_most(
                    labelled.groupBy(label).count(), _MAX_CLASSES, f"values of {label}"
                )
            )
        sizes = {
            value: size
            for value, size in class_sizes.items()
            if size and value is not None
        }
        if not (row_count := sum(sizes.values())):
            raise ValueError(f"There are no rows with a {label} to learn from.")
        class_weights = {
            value: row_count / (len(sizes) * size) for value, size in sizes.items()
        }
        if row_count > _MOST_CACHED_ROWS:
            return cls(
                Cells.of(labelled, feature_cols, label, class_weights),
                tuple(feature_cols),
                label,
            )
        examples = repartition_for_training(
            labelled, [*feature_cols, label], row_count, _MIN_ROWS_PER_TASK
        ).select(
            feature_vector(feature_cols).alias(FEATURES),
            flag(col(label) == 1)
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
            map_to_literals(col(label), class_weights).alias("weight"),
        )
        return cls(examples, tuple(feature_cols), label)


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its ordered feature column names."""

    model: RandomForestClassificationModel
    inputs: Sequence[str]

    @classmethod
    def fit(
        cls,
        train: DataFrame | TrainingSet,
        feature_cols: Sequence[str],
        label: str,
        settings: ForestSettings = ForestSettings(),
        class_sizes: Mapping[Hashable, int] | None = None,
    ) -> Forest:
        """Fit a forest that predicts the probability that `label` is 1, giving each class the same total weight.

        Pass known row counts per label as `class_sizes` to skip counting them. Datasets too large for MLlib to cache
        use `grow_trees`, which fits the same kind of forest on all rows with its own random sampling.
        """
        examples = TrainingSet.of(train, feature_cols, label, class_sizes).examples
        learner = RandomForestClassifier(
            featuresCol=FEATURES,
            weightCol="weight",
            probabilityCol="_chances",
            rawPredictionCol="",
            predictionCol="",
            numTrees=settings.trees,
            maxDepth=settings.depth,
            featureSubsetStrategy=str(math.isqrt(len(feature_cols))),
            seed=settings.seed,
            cacheNodeIds=True,
            checkpointInterval=-1,
        )
        if isinstance(examples, Cells):
            nodes = grow_trees(examples, settings.trees, settings.depth, settings.seed)
            return cls(
                _build_model_from_nodes(
                    examples.table.sparkSession, learner, len(feature_cols), nodes
                ),
                tuple(feature_cols),
            )
        # Copying drops the training summary, which references the session and would be serialized with every task.
        return cls(learner.fit(examples).copy(), tuple(feature_cols))

    @classmethod
    def load(cls, path: str, feature_cols: Sequence[str]) -> Forest:
        """Load a saved model. `feature_cols` must match the columns it was trained on."""
        return cls(RandomForestClassificationModel.load(path), tuple(feature_cols))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.model.save(path)

    def score(
        self,
        df: DataFrame,
        probability_col: str = "probability",
        prediction_col: str = "predicted",
    ) -> DataFrame:
        """Add the probability of class 1 and the `predicted_class`. Also supports streaming DataFrames."""
        scored = self.model.transform(
            df.withColumn(FEATURES, feature_vector(self.inputs))
        )
        with_probability = scored.select(
            *df.columns, vector_to_array(col("_chances"))[1].alias(probability_col)
        )
        return with_probability.withColumn(
            prediction_col, predicted_class(probability_col)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by impurity-based importance. `is_major` flags those with at least half the maximum."""
        feature_importances = zip(
            self.inputs, self.model.featureImportances.toArray().tolist()
        )
        ranked = sort_report(
            create_literal_df(
                spark, feature_importances, "feature string, importance double"
            ),
            [desc("importance"), "feature"],
            "importance_rank",
        )
        max_importance = first("importance").over(Window.orderBy("importance_rank"))
        return ranked.withColumn("is_major", col("importance") >= max_importance / 2)


def _build_model_from_nodes(
    spark: SparkSession, learner: RandomForestClassifier, width: int, nodes: pa.Table
) -> RandomForestClassificationModel:
    """Write `nodes` into a saved placeholder model and load it, as Python has no other way to pass nodes to MLlib."""
    placeholder_df = spark.range(0, 1, numPartitions=1).select(
        array_to_vector(lit([0.0] * width)).alias(FEATURES),
        lit(0.0).alias("label", metadata=_BINARY_LABEL_METADATA),
        lit(1.0).alias("weight"),
    )
    model_dir = Folder(spark, new_scratch_path(spark)).claim()
    try:
        learner.fit(placeholder_df).save(model_dir.path)
        data_path = (model_dir / "data").path
        spark.createDataFrame(
            nodes, spark.read.parquet(data_path).schema
        ).write.parquet(data_path, mode="overwrite")
        return RandomForestClassificationModel.load(model_dir.path)
    finally:
        model_dir.remove()
