"""Restore arrival order across messages from multiple feeds.

Micro-batches are limited in size, so one feed or file may run far ahead of another while reading
a backlog. Each batch is therefore buffered first, with only the columns the job needs. Messages
are then emitted in *steps*, up to an arrival-time watermark that every feed has reached.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftloom.functions.times import timestamp_literal
from shiftloom.sources.feeds import Feed
from shiftloom.sources.tables import MessageSource
from shiftloom.storage.folders import Folder
from shiftloom.storage.layouts import AppendTable, format_sequence_name
from shiftloom.streaming.runtime import (
    StartingPosition,
    await_all,
    read_feeds,
    start_query,
)


class ArrivalBatch(NamedTuple):
    """One step's new messages, up to the ``clock`` watermark. A retry yields the same batch."""

    number: int
    previous: str | None
    """The batch name of the previous step."""
    messages: DataFrame
    clock: datetime
    is_final: bool
    """Whether no more input is expected for now, so all pending output should be flushed."""


class ArrivalProcessor:
    """Buffers each micro-batch after applying ``preprocess``, and calls ``process`` for each step.

    ``preprocess`` must preserve the ``feed`` and ``received_at`` of each feed's latest message.
    """

    def __init__(
        self,
        folder: Folder,
        feeds: Sequence[Feed],
        preprocess: Callable[[DataFrame], DataFrame],
        process: Callable[[ArrivalBatch], object],
        idle_timeout_seconds: float,
    ) -> None:
        self._folder = folder
        self._feeds = feeds
        self._narrow = preprocess
        self._process = process
        self._silence_seconds = idle_timeout_seconds
        self._steps = AppendTable(folder / "steps", "")

    def start(
        self,
        source: MessageSource,
        every: str | None,
        position: StartingPosition,
        flush: bool,
    ) -> StreamingQuery:
        """Buffer the backlog, then start the query that emits messages.

        A step is final if ``flush`` is set, or once a live query's feeds reach the idle timeout.
        """
        messages = read_feeds(
            source, self._feeds, self._folder, position, with_ticks=True
        )

        def start_stream(every: str | None = None, **flags: bool) -> StreamingQuery:
            process_batch = partial(self._take, is_live=bool(every), **flags)
            return start_query(
                messages, process_batch, self._folder / "position", every
            )

        await_all([start_stream(buffer_only=True, flush=False)])
        return start_stream(every, buffer_only=False, flush=flush)

    def _take(
        self,
        batch: DataFrame,
        batch_id: int,
        buffer_only: bool,
        flush: bool,
        is_live: bool,
    ) -> None:
        load_name = format_sequence_name("batch", batch_id)
        df = self._narrow(batch)
        buffer = AppendTable(self._folder / "arrivals", df.schema)
        if not batch.isEmpty():
            buffer.append(df, load_name)
        step = self._steps.load_folder(load_name)
        if not (buffer_only or step.exists()) and (
            plan := self._plan(buffer, load_name, flush, is_live)
        ):
            step.write_once(lambda staging: staging.write_note(plan))
        if step.exists():
            self._process(self._step(buffer, batch_id, step.read_note()))

    def _plan(
        self, buffer: AppendTable, load_name: str, flush: bool, is_live: bool
    ) -> dict[str, Any] | None:
        """Return the loads and time range for this batch's step, or None if there is no work."""
        previous_step = self._steps.last_load(before=load_name)
        last_plan = (
            self._steps.load_folder(previous_step).read_note()
            if previous_step
            else None
        )
        new_loads = list(
            takewhile(lambda name: name > (previous_step or ""), buffer.loads())
        )
        pending_loads = last_plan["unfinished"] if last_plan else {}
        last_watermark = last_plan["clock"] if last_plan else datetime.min.isoformat()
        if not new_loads and not pending_loads:
            if last_plan is None or last_plan["is_final"]:
                return None
            if not (
                flush
                or is_live
                and time.time() - last_plan["at"] >= self._silence_seconds
            ):
                return None
            flush = True

        latest_arrivals = {
            name: self._newest_by_feed(buffer.read(name)) for name in new_loads
        }
        end_times = pending_loads | {
            name: max(times, default=last_watermark)
            for name, times in latest_arrivals.items()
        }
        # Feeds in this batch may have hit the batch size limit. The others are already caught up.
        candidates = (
            [min(latest_arrivals[load_name])]
            if latest_arrivals.get(load_name) and not flush
            else end_times.values()
        )
        watermark = max([last_watermark, *candidates])
        for name in (
            set(last_plan["fresh"] + last_plan["held"]).difference(pending_loads)
            if last_plan
            else ()
        ):
            buffer.load_folder(name).remove_if_own()
        if last_plan and last_plan["previous"]:
            self._steps.load_folder(last_plan["previous"]).remove_if_own()
        return {
            "previous": previous_step,
            "fresh": new_loads,
            "held": list(pending_loads),
            "unfinished": {
                name: end for name, end in end_times.items() if end > watermark
            },
            "since": last_watermark,
            "clock": watermark,
            "is_final": flush,
            "at": time.time(),
        }

    @staticmethod
    def _newest_by_feed(messages: DataFrame) -> list[str]:
        latest_arrivals = messages.groupBy("feed").agg(F.max("received_at")).collect()
        return [received_at.isoformat() for _, received_at in latest_arrivals]

    @staticmethod
    def _step(buffer: AppendTable, batch_id: int, note: dict[str, Any]) -> ArrivalBatch:
        last_watermark, watermark = (
            datetime.fromisoformat(note[key]) for key in ("since", "clock")
        )
        received_at = F.col("received_at")
        pending_messages = buffer.read_loads(note["held"]).filter(
            received_at > timestamp_literal(last_watermark)
        )
        messages = buffer.read_loads(note["fresh"]).unionByName(pending_messages)
        ready_messages = messages.filter(received_at <= timestamp_literal(watermark))
        return ArrivalBatch(
            batch_id, note["previous"], ready_messages, watermark, note["is_final"]
        )
