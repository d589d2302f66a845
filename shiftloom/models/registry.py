"""Versioned model storage and the training run log."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftloom.functions.times import utc_now
from shiftloom.models.boosting import MachineTypeModel, UntrainedModel
from shiftloom.storage.folders import Folder
from shiftloom.storage.layouts import AppendTable, VersionedStore

log = logging.getLogger(__name__)

CYCLE_TIME = "cycle_time"
BREAKDOWN_RISK = "breakdown_risk"
SITE_CYCLE_TIME = "site_cycle_time"

_LOG_SCHEMA = """model STRING, site_id BIGINT, trained_at TIMESTAMP_NTZ, saved_to STRING,
    params MAP<STRING, DOUBLE>, metrics MAP<STRING, DOUBLE>, warning STRING"""


@dataclass(frozen=True)
class ModelRegistry:
    """A versioned model store. Training adds a new version, and scoring loads the latest."""

    folder: Folder

    def versions(self, name: str) -> VersionedStore:
        """Return the store holding a model's saved versions."""
        return VersionedStore(self.folder / name)

    def save(self, name: str, model: MachineTypeModel) -> Folder:
        """Save a new model version and return its folder."""
        return self.versions(name).add(model.save)

    def load(self, name: str) -> MachineTypeModel | UntrainedModel:
        """Load the latest model version, or return an :class:`UntrainedModel` if none exists."""
        version = self.versions(name).latest()
        if version is None:
            log.warning("there is no %s model in %s", name, self.folder.path)
            return UntrainedModel()
        return MachineTypeModel.load(version)

    def log_training(
        self,
        name: str,
        model_folder: Folder | None,
        summary: DataFrame,
        param_cols: Sequence[str],
        metric_cols: Sequence[str],
    ) -> None:
        """Log the ``site_id``, ``warning``, parameters and metrics of each row in ``summary``."""

        def to_map(columns: Sequence[str]) -> Column:
            return F.expr(
                "map({})".format(", ".join(f"'{c}', double({c})" for c in columns))
            )

        entries = summary.select(
            F.lit(name).alias("model"),
            "site_id",
            utc_now().alias("trained_at"),
            F.lit(model_folder.path if model_folder else None)
            .cast("string")
            .alias("saved_to"),
            to_map(param_cols).alias("params"),
            to_map(metric_cols).alias("metrics"),
            "warning",
        )
        self._log.append(entries, f"{name}-{uuid.uuid4().hex}")

    def training_runs(self) -> DataFrame:
        """Return all logged training runs. ``site_id`` is null for models trained on all sites."""
        return self._log.read()

    @property
    def _log(self) -> AppendTable:
        return AppendTable(self.folder / "training_runs", _LOG_SCHEMA)
