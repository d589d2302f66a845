"""One cycle-time model per site, all trained in a single job.

With one-hot types as the only features, the least-squares fit is each type's mean duration. One
aggregation therefore fits every model, and even a very large site is distributed across tasks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.state import SITE_KEY
from shiftloom.models.registry import SITE_CYCLE_TIME, ModelRegistry
from shiftloom.models.splits import random_split
from shiftloom.models.training import MIN_RUNS
from shiftloom.operators.combine import join_lookup
from shiftloom.storage.intermediate import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SiteModels:
    """Per-site models, stored as the total training ``runs`` and ``minutes`` per site and type."""

    totals: DataFrame

    @classmethod
    def load(cls, registry: ModelRegistry, site_id: int | None = None) -> SiteModels:
        """Load the latest saved models, optionally filtered to one site."""
        version = registry.versions(SITE_CYCLE_TIME).require_latest()
        schema = "site_id BIGINT, type STRING, runs BIGINT, minutes BIGINT"
        totals = version.spark.read.schema(schema).parquet(version.path)
        return cls(
            totals if site_id is None else totals.filter(F.col("site_id") == site_id)
        )

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add the predicted minutes for each row's site and type, falling back to the site mean."""
        by_type = self.totals.selectExpr(
            "site_id", "type", "minutes / runs AS _type_mean"
        )
        by_site = self.totals.groupBy("site_id").agg(
            F.expr("sum(minutes) / sum(runs) AS _site_mean")
        )
        return join_lookup(
            join_lookup(df, by_type, ["site_id", "type"]), by_site, SITE_KEY
        ).selectExpr(*df.columns, f"coalesce(_type_mean, _site_mean) AS {name}")


def train_site_models(runs: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Train, log and save a model for each site. ``runs`` should be materialized.

    Returns the runs with ``is_test``, ``predicted_minutes`` and their site's ``test_mae_minutes``.
    """
    split_runs = random_split(runs)
    totals = (
        split_runs.filter("NOT is_test")
        .groupBy("site_id", "type")
        .agg(F.expr("count(*) AS runs"), F.expr("sum(duration_minutes) AS minutes"))
        # Sort by site to enable file skipping when loading a single site's model.
        .orderBy("site_id", "type")
    )
    version = registry.versions(SITE_CYCLE_TIME).add(
        lambda staging: totals.write.parquet(staging.path)
    )

    scored = SiteModels.load(registry).predict(split_runs, "predicted_minutes")
    error_expr = "IF(is_test, abs(predicted_minutes - duration_minutes), NULL)"
    warning_expr = f"IF(count(*) < {MIN_RUNS}, concat('only ', count(*), ' runs to learn from'), NULL)"
    summary = materialize(
        scored.groupBy("site_id").agg(
            F.expr("count_if(NOT is_test) AS training_rows"),
            F.expr(f"avg({error_expr}) AS test_mae_minutes"),
            F.expr(f"{warning_expr} AS warning"),
        )
    )
    registry.log_training(
        SITE_CYCLE_TIME, version, summary, ["training_rows"], ["test_mae_minutes"]
    )
    low_data_site_count = summary.filter("warning IS NOT NULL").count()
    if low_data_site_count:
        log.warning(
            "%d sites have fewer than %d runs; see the training log",
            low_data_site_count,
            MIN_RUNS,
        )
    return join_lookup(scored, summary.select("site_id", "test_mae_minutes"), SITE_KEY)
