"""Current-state tables, updated incrementally from the live feeds to avoid rescanning history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shiftloom.analytics.state import MACHINES, ORDERS, SITE_KEY, EntityState
from shiftloom.operators.combine import union_by_name
from shiftloom.plans.durations import MeanRunTimeEstimator, RunTimeEstimator
from shiftloom.plans.inputs import PlanInputs
from shiftloom.session import run_concurrently
from shiftloom.sources.feeds import MACHINE
from shiftloom.sources.messages import filter_rejected
from shiftloom.sources.tables import HistorySource, MessageSource
from shiftloom.storage.folders import Folder
from shiftloom.storage.history import get_quarantine_table
from shiftloom.storage.intermediate import materialize_all
from shiftloom.storage.layouts import KeyedTable, format_sequence_name
from shiftloom.streaming.runtime import cached, read_feeds, start_query


class CurrentState:
    """The persisted state of all machines, orders or operators.

    If ``history_source`` is given, it is used to seed state that has not been initialized yet.
    """

    def __init__(
        self,
        entity: EntityState,
        folder: Folder,
        history_source: HistorySource | None = None,
    ) -> None:
        self.entity, self._folder = entity, folder
        empty_dfs = (
            folder.spark.read.schema(f.history_schema).parquet() for f in entity.facts
        )
        history_dfs = (
            map(history_source.history, entity.facts) if history_source else empty_dfs
        )
        initial_state = entity.from_history(*history_dfs)
        self.table = KeyedTable(
            folder / entity.name, initial_state.schema, entity.combine, SITE_KEY
        )
        if history_source:
            self.table.seed(initial_state)
        self.quarantine = get_quarantine_table(folder)

    def start(self, source: MessageSource, every: str | None = None) -> StreamingQuery:
        """Start streaming updates from the entity's feeds, quarantining invalid messages."""
        return _start_state_updates(
            [self], self.entity.name, self._folder, source, every
        )

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert a batch of decoded messages. Late-arriving data never overwrites a newer fact."""
        self.table.merge(
            self.entity.combine(self.entity.from_messages(messages)), batch_id
        )

    def facts_during(
        self, messages: DataFrame, batch_id: int, sites: DataFrame
    ) -> DataFrame:
        """Union a batch's facts, including ``received_at``, with the prior state for ``sites``."""
        prior_state = self.table.uncombined(before_batch=batch_id, near=sites)
        return union_by_name([prior_state, self.entity.from_messages(messages)])

    def read(self) -> DataFrame:
        """Return the current state, with one row per entity."""
        return self.entity.current(self.table.read())


class LivePlant:
    """The persisted machine and order state, which is all the state that planning reads.

    Each entity tracks its latest event time, from which each site's current time is derived.
    """

    def __init__(
        self, folder: Folder, history_source: HistorySource | None = None
    ) -> None:
        self._folder = folder
        self.states = run_concurrently(
            folder.spark,
            [
                partial(CurrentState, entity, folder, history_source)
                for entity in (MACHINES, ORDERS)
            ],
        )

    @classmethod
    def with_run_times(cls, folder: Folder, history_source: HistorySource) -> LivePlant:
        """Seed the state from history and save mean run times with it. Both are idempotent."""

        def write_mean_run_times(staging: Folder) -> None:
            MeanRunTimeEstimator.of(history_source.history(MACHINE)).save(staging)

        store_run_times = partial(
            (folder / "run_times").write_once, write_mean_run_times
        )
        return run_concurrently(
            folder.spark, [partial(cls, folder, history_source), store_run_times]
        )[0]

    def start(self, source: MessageSource, every: str | None = None) -> StreamingQuery:
        """Start streaming updates from the three plant feeds, quarantining invalid messages."""
        return _start_state_updates(self.states, "plant", self._folder, source, every)

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        """Upsert a batch of decoded messages into both state tables."""
        merge_tasks = [
            partial(state.merge, messages, batch_id) for state in self.states
        ]
        run_concurrently(self._folder.spark, merge_tasks)

    def run_times(self) -> MeanRunTimeEstimator:
        """Load the run-time estimator saved by :meth:`with_run_times`."""
        return MeanRunTimeEstimator.load(self._folder / "run_times")

    def snapshot(self, sites: DataFrame | None = None) -> list[DataFrame]:
        """Materialize the current machine and order state, optionally filtered to ``sites``."""
        return materialize_all(*(state.table.read(only=sites) for state in self.states))

    def plan_inputs(
        self, estimator: RunTimeEstimator, sites: DataFrame | None = None
    ) -> PlanInputs:
        """Build planning inputs from the current state without reading history."""
        return PlanInputs.from_state(*self.snapshot(sites), estimator)


def _start_state_updates(
    states: Sequence[CurrentState],
    query_name: str,
    folder: Folder,
    source: MessageSource,
    every: str | None,
) -> StreamingQuery:
    @cached
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine_task = partial(
            get_quarantine_table(folder).append,
            filter_rejected(batch),
            format_sequence_name(query_name, batch_id),
        )
        merge_tasks = [partial(state.merge, batch, batch_id) for state in states]
        run_concurrently(batch.sparkSession, [quarantine_task, *merge_tasks])

    messages = read_feeds(
        source, [feed for state in states for feed in state.entity.facts], folder
    )
    return start_query(
        messages, process_batch, folder / "positions" / query_name, every
    )
