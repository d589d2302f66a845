"""Rate limiting in event time: fire on the first event, then at most once per cooldown."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.functions.times import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from shiftloom.operators.combine import join_lookup
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)


def with_firing_time(
    events: DataFrame, key: str, time_col: str, cooldown_seconds: int
) -> DataFrame:
    """Add ``fired_at``, the firing time of each event after throttling per ``key``.

    Each firing occurs at the first event after the previous firing or when the cooldown expires,
    whichever is later. An event is assigned to the earliest firing at or after its event time.

    Each firing depends on the previous one, but only the first and last event in each
    cooldown-sized time bucket matter. Events are therefore pre-aggregated, and the sequential pass
    reads one row per key and bucket regardless of volume: 5,760 a day for a 15-second cooldown.
    """
    if cooldown_seconds < 1:
        raise ValueError(
            f"the cooldown must be at least one second, not {cooldown_seconds}"
        )
    cooldown_micros = cooldown_seconds * MICROS_PER_SECOND
    bucketed_events = events.withColumn("_at", epoch_micros(time_col)).withColumn(
        "_cell", F.expr(f"_at - pmod(_at, {cooldown_micros})")
    )
    buckets = bucketed_events.groupBy(key, "_cell").agg(
        F.expr("min(_at) AS _first"), F.expr("max(_at) AS _last")
    )
    firings = (
        buckets.repartition(key)
        .sortWithinPartitions(key, "_cell")
        .mapInArrow(partial(_assign_firing_times, cooldown_micros), buckets.schema)
    )
    fired_at = from_epoch_micros("IF(_at <= _first, _first, _last)").alias("fired_at")
    return join_lookup(bucketed_events, firings, [key, "_cell"]).select(
        *events.columns, fired_at
    )


def _assign_firing_times(
    cooldown: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the first and last event time of each sorted bucket with their firing times.

    A gap of two cooldowns resets the throttle, so only buckets within a burst need a sequential pass.
    """
    previous_key, fired_at = None, 0
    for batch in batches:
        keys, buckets, first_times, last_times = batch.columns
        first_times = first_times.to_numpy()
        last_times = last_times.to_numpy()
        firing_times = np.stack(
            [first_times, first_times + cooldown * (last_times > first_times)]
        )
        key_codes = keys.dictionary_encode("encode").indices.to_numpy()
        in_burst = (key_codes[1:] == key_codes[:-1]) & (
            first_times[1:] - last_times[:-1] < 2 * cooldown
        )
        for row in np.flatnonzero(
            np.append(keys[0] == previous_key, in_burst)
        ).tolist():
            fired_at = firing_times.item(1, row - 1) if row else fired_at
            for endpoint, event_time in enumerate(
                (first_times.item(row), last_times.item(row))
            ):
                if event_time > fired_at:
                    fired_at = max(fired_at + cooldown, event_time)
                firing_times[endpoint, row] = fired_at
        previous_key = keys[-1]
        fired_at = firing_times.item(1, -1)
        yield pa.record_batch([keys, buckets, *firing_times], schema=batch.schema)
