"""Features for both models: a one-hot encoding of the machine types that have a completed run.

Training and scoring share this module to prevent training-serving skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.operators.combine import join_lookup
from shiftloom.operators.ordered import with_row_number
from shiftloom.storage.folders import Folder
from shiftloom.storage.intermediate import materialize


@dataclass(frozen=True)
class FeatureIndex:
    """A lookup table of ``type``, ``feature_name`` and ``feature_index``, in code point order."""

    table: DataFrame

    @classmethod
    def of(cls, runs: DataFrame) -> FeatureIndex:
        """Build the index from the distinct non-null types in ``runs``."""
        types = (
            runs.filter("type IS NOT NULL")
            .selectExpr("'type' AS source", "type")
            .distinct()
        )
        ranked = with_row_number(materialize(types), ["source"], ["type"], "position")
        return cls(
            ranked.selectExpr(
                "type",
                "concat('type_', type) AS feature_name",
                "int(position - 1) AS feature_index",
            )
        )

    @classmethod
    def load(cls, folder: Folder) -> FeatureIndex:
        """Load an index written by :meth:`save`."""
        reader = folder.spark.read.schema(
            "type STRING, feature_name STRING, feature_index INT"
        )
        return cls(reader.parquet(folder.path))

    def save(self, folder: Folder) -> None:
        """Save the index to a new folder for use at scoring time."""
        self.table.write.parquet(folder.path)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a sparse one-hot encoding: ``feature_count`` and each row's active feature.

        For a null type or one unseen in training, ``feature_index`` and ``feature_name`` are null,
        representing the zero vector. ``is_unseen`` flags the unseen types.
        """
        feature_count = self.table.selectExpr("int(count(*))").scalar()
        return join_lookup(df, self.table, ["type"]).select(
            "*",
            feature_count.alias("feature_count"),
            F.expr("type IS NOT NULL AND feature_index IS NULL AS is_unseen"),
        )
