"""Replay stored tables as streams of micro-batches, in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftloom.functions.times import epoch_micros
from shiftloom.operators.combine import union_by_name
from shiftloom.session import run_concurrently
from shiftloom.sources.feeds import Feed
from shiftloom.sources.tables import InputTables, history_table, message_table
from shiftloom.storage.folders import Folder


class Replay:
    """Populates ``source``, an initially empty folder of tables, one slice at a time.

    All tables are range-partitioned on the integer ``arrival_col`` with the same boundaries, so no
    row is delivered before an earlier row of any table. Slices are written in parallel, each to
    as many files as needed.
    """

    def __init__(
        self,
        folder: Folder,
        tables: Mapping[str, DataFrame],
        arrival_col: Column,
        batches: int,
    ) -> None:
        self._staged = folder / "staged"
        self._inbox = folder / "inbox"
        self._names, self._batches = list(tables), batches
        self.source = InputTables(folder.spark, self._inbox.path)

        arrivals = union_by_name(
            df.select(arrival_col.alias("arrival")) for df in tables.values()
        )
        min_arrival, max_arrival = (
            arrivals.selectExpr("min(arrival)", "max(arrival)").fillna(0).first()
        )
        slice_width = (max_arrival - min_arrival) // batches + 1

        # Filter per slice, because a partitioned write would sort each input split.
        def write_slice(
            df: DataFrame, temp_folder: Folder, index: int, start: int
        ) -> None:
            slice_df = df.filter(
                arrival_col.between(start, min(start + slice_width - 1, max_arrival))
            )
            if not slice_df.isEmpty():
                slice_df.write.parquet((temp_folder / f"slice={index}").path)

        def stage_table(name: str, df: DataFrame) -> None:
            def write_slices(temp_folder: Folder) -> None:
                temp_folder.make()
                slice_specs = enumerate(
                    range(min_arrival, max_arrival + 1, slice_width)
                )
                writes = (
                    partial(write_slice, df, temp_folder, *spec) for spec in slice_specs
                )
                run_concurrently(folder.spark, writes)

            (self._staged / name).write_once(write_slices)
            (self._inbox / name).make()

        run_concurrently(
            folder.spark, (partial(stage_table, *table) for table in tables.items())
        )

    @classmethod
    def of_messages(
        cls, tables: InputTables, feeds: Iterable[Feed], folder: Folder, batches: int
    ) -> Replay:
        """Create a replay of the message tables of ``feeds``, ordered by broker receive time."""
        messages = {message_table(feed): tables.messages(feed) for feed in feeds}
        return cls(folder, messages, epoch_micros("received_at"), batches)

    @classmethod
    def of_histories(
        cls, tables: InputTables, feeds: Iterable[Feed], folder: Folder, batches: int
    ) -> Replay:
        """Create a replay of the history tables of ``feeds``, in ingestion order."""
        histories = {history_table(feed): tables.history(feed) for feed in feeds}
        return cls(folder, histories, F.col("seq"), batches)

    def play(self, start_job: Callable[[InputTables], StreamingQuery]) -> None:
        """Deliver each slice, then resume the job with ``start_job`` and wait for it to finish."""
        for source in self:
            start_job(source).awaitTermination()

    def __iter__(self) -> Iterator[InputTables]:
        """Deliver the slices in order, yielding the source after each one."""
        for index in range(self._batches):
            for name in self._names:
                staged = self._staged / name / f"slice={index}"
                if staged.exists():
                    staged.move_to(self._inbox / name / f"slice={index}")
            yield self.source
