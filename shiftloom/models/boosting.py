"""Gradient-boosted trees on one-hot encoded machine types."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.models.features import FeatureIndex
from shiftloom.models.splits import SEED
from shiftloom.operators.combine import join_lookup
from shiftloom.session import run_concurrently
from shiftloom.storage.folders import Folder
from shiftloom.storage.intermediate import materialize

Learner = type[GBTRegressor] | type[GBTClassifier]

TREES = 50
MAX_DEPTH = 3
LEARNING_RATE = 0.3


@dataclass(frozen=True)
class MachineTypeModel:
    """A fitted GBT pipeline and its feature index. Supports any number of machine types."""

    pipeline: PipelineModel
    features: FeatureIndex

    @classmethod
    def fit(
        cls, learner: Learner, examples: DataFrame, features: FeatureIndex
    ) -> MachineTypeModel:
        """Fit a model on ``examples`` with columns ``type``, ``label`` and ``weight``.

        Runs of the same type have identical features, so they are pre-aggregated into weighted
        examples. This makes the cost of boosting independent of the number of runs.
        """
        features = FeatureIndex(materialize(features.table))
        # The index after the last feature encodes as all zeros. Spark needs at least one feature.
        zero_index = features.table.selectExpr("greatest(count(*), 1) AS feature_index")
        encoder = OneHotEncoder(inputCol="feature_index", outputCol="_features").fit(
            zero_index
        )
        indexed = join_lookup(examples, features.table, ["type"])
        encoded = encoder.transform(
            indexed.fillna({"feature_index": encoder.categorySizes[0] - 1})
        )
        # Clear the metadata, since categorical features would require at least two examples.
        encoded = encoded.withMetadata("_features", {})
        estimator = learner(
            featuresCol="_features",
            weightCol="weight",
            maxIter=TREES,
            maxDepth=MAX_DEPTH,
            stepSize=LEARNING_RATE,
            seed=SEED,
        )
        return cls(PipelineModel([encoder, estimator.fit(encoded)]), features)

    @classmethod
    def load(cls, folder: Folder) -> MachineTypeModel:
        """Load a model written by :meth:`save`."""
        return cls(
            PipelineModel.load((folder / "trees").path),
            FeatureIndex.load(folder / "features"),
        )

    def save(self, folder: Folder) -> None:
        """Save the pipeline and its feature index to a new folder."""
        save_tasks = [
            lambda: self.pipeline.save((folder / "trees").path),
            lambda: self.features.save(folder / "features"),
        ]
        run_concurrently(folder.spark, save_tasks)

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the prediction, or classifier probability, for each ``type``.

        Each type is scored once, and the scores are joined back to ``df``.
        """
        scores = self._score(self.features.table).select(
            "type", F.col("_score").alias(name)
        )
        scored = join_lookup(df, scores, ["type"])
        return scored.withColumn(
            name, F.coalesce(name, F.lit(self._score_without_type))
        )

    @cached_property
    def _score_without_type(self) -> float:
        zero_index = F.lit(self.pipeline.stages[0].categorySizes[0] - 1).alias(
            "feature_index"
        )
        indexed = self.features.table.sparkSession.range(1, numPartitions=1).select(
            zero_index
        )
        return self._score(indexed).select("_score").first()[0]

    def _score(self, indexed: DataFrame) -> DataFrame:
        scored = self.pipeline.transform(indexed)
        is_classifier = "probability" in scored.columns
        score = (
            vector_to_array("probability")[1] if is_classifier else F.col("prediction")
        )
        return scored.withColumn("_score", score)


@dataclass(frozen=True)
class UntrainedModel:
    """A placeholder model used when there is no training data."""

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add a null prediction."""
        return df.withColumn(name, F.expr("double(NULL)"))
