"""Temporal joins that avoid a Cartesian product within each group."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.functions.times import epoch_seconds
from shiftloom.operators.combine import union_by_name
from shiftloom.operators.ordered import with_running_max
from shiftloom.operators.selection import top_k

AsofDirection = Literal["at_or_before", "before", "at_or_after"]

_CANDIDATES_PER_TASK = 1_000_000


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    match: AsofDirection = "at_or_before",
) -> DataFrame:
    """Join each distinct probe on ``keys`` to the nearest event in the ``match`` direction.

    Times have one-second precision. Ties resolve to the greatest event, comparing the remaining
    columns from left to right. Unmatched probes get nulls. Both sides are unioned into one
    timeline and events are forward-filled, so the join costs one sort. The inputs are scanned
    more than once and should be materialized tables or simple views of them.
    """
    direction = -1 if match == "at_or_after" else 1
    probe_offset = 1 if match == "before" else 0
    probe_columns = [name for name in probes.columns if name not in keys]
    event_columns = [name for name in events.columns if name not in keys]
    timeline = union_by_name(
        [
            probes.select(
                *keys,
                (epoch_seconds(probe_time) * direction - probe_offset).alias("_tick"),
                F.struct(*probe_columns).alias("_probe"),
            ),
            events.select(
                *keys,
                (epoch_seconds(event_time) * direction).alias("_tick"),
                F.struct("_tick", *event_columns).alias("_event"),
            ),
        ]
    )
    # Events have a null _probe and nulls sort first, so a probe can match events at the same tick.
    matched = with_running_max(
        timeline, keys, ["_tick", "_probe", "_event"], _nearest="_event"
    )
    return matched.filter("_probe IS NOT NULL").select(
        *keys, "_probe.*", *(f"_nearest.{name}" for name in event_columns)
    )


def top_k_at_steps(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k: int,
    last_step: int,
    classes: Sequence[str] = (),
    point_count: int = 0,
) -> DataFrame:
    """Join each point to a small candidate set of covering spans that includes the top ``k``.

    A point has a ``step`` from 0 to ``last_step``. A span covers ``[first_step, end_step)`` and is
    open-ended if ``end_step`` is null. With ``classes``, the candidates include the top ``k`` by
    ``order`` within each class.

    As in a segment tree, each span is decomposed into aligned blocks of 1, 2, 4, ... steps, at most
    two per size, and each block keeps its top ``k`` spans. A point falls in one block per size, so
    the cost is O((spans + k * points) * log(steps)), versus O(spans * points) for a range join.

    If ``point_count`` is given, large joins are repartitioned to limit the rows per task.
    """
    max_level = last_step.bit_length()
    levels = F.expr(f"explode(sequence(0, {max_level})) AS _level")
    join_keys = [*keys, "_level", "_block"]
    span_blocks = (
        spans.select("*", levels)
        .selectExpr(
            "*",
            "shiftright(first_step + shiftleft(1L, _level) - 1, _level) AS _from",
            f"shiftright(least(end_step, {1 << max_level}L), _level) AS _to",
        )
        .filter("_from < _to")
        .selectExpr(
            *(name for name in spans.columns if name not in ("first_step", "end_step")),
            "_level",
            # Keep edge blocks whose sibling is not fully covered; larger blocks cover the rest.
            """explode(array(IF(_from % 2 = 1, _from, NULL), IF(_to % 2 = 1, _to - 1, NULL)))
               AS _block""",
        )
        .filter("_block IS NOT NULL")
    )
    block_index = F.expr("shiftright(bigint(step), _level)")
    probes = points.select("*", levels).withColumn("_block", block_index)
    candidates = top_k(span_blocks, [*join_keys, *classes], order, k)
    num_partitions = point_count * (max_level + 1) * k // _CANDIDATES_PER_TASK
    if num_partitions > points.sparkSession.sparkContext.defaultParallelism:
        num_partitions = max(
            num_partitions,
            int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        probes, candidates = (
            df.repartition(num_partitions, *join_keys) for df in (probes, candidates)
        )
    # Force a sort-merge join: Spark uses pre-explode size estimates and would broadcast too much.
    return probes.join(candidates.hint("merge"), join_keys).drop("_level", "_block")
