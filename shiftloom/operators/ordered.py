"""Skew-tolerant window functions.

Each function is equivalent to a plain ``PARTITION BY keys ORDER BY order`` window and shuffles the
rows once, but splits oversized groups into chunks (see :mod:`shiftloom.operators.chunks`).
The input is scanned more than once, so pass a materialized table or a simple view of one.
``order`` lists ascending sort columns, the first of which must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.operators.chunks import CHUNK, Chunks
from shiftloom.operators.combine import join_lookup
from shiftloom.storage.intermediate import materialize

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_CARRY_MERGE_EXPRS = {
    "sum": "{own} + coalesce({carried}, 0)",
    "max": "greatest({own}, {carried})",
}


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **previous: str
) -> DataFrame:
    """Add lag columns, e.g. ``prev_status="status"``, which are null on a group's first row.

    Rows are deduplicated on ``keys`` and ``order``.
    """
    chunks = Chunks(df, keys, order)
    chunked = chunks.thinned_rows()
    if chunks.any_split:
        # Copy each chunk's boundary row into the next chunk, where it is only used as lag input.
        chunked = chunked.unionByName(
            chunks.cut_rows().withColumn(CHUNK, F.expr(f"{CHUNK} + 1"))
        )
    return (
        chunked.selectExpr(
            "*",
            *(
                f"lag({expr}) OVER ({chunks.window}) AS {name}"
                for name, expr in previous.items()
            ),
            f"{chunks.is_copy} AS _is_copy",
            f"{CHUNK} > 0 AND lag({order[0]}) OVER ({chunks.window}) IS NULL AS _is_lead_in",
        )
        .filter("NOT _is_copy AND NOT _is_lead_in")
        .select(*df.columns, *previous)
    )


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **sums: str
) -> DataFrame:
    """Add running sums through the current row, e.g. ``level="change"``. Nulls count as 0."""
    chunks = Chunks(df, keys, order)
    exprs = {name: f"coalesce({expr}, 0)" for name, expr in sums.items()}
    return _with_running_aggregate(
        "sum", exprs, chunks, chunks.all_rows(), keys
    ).select(*df.columns, *sums)


def with_running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **maxima: str
) -> DataFrame:
    """Add running maxima through the current row, e.g. ``max_event_time="event_time"``.

    Rows are deduplicated on ``keys`` and ``order``.
    """
    chunks = Chunks(df, keys, order)
    return (
        _with_running_aggregate("max", maxima, chunks, chunks.thinned_rows(), keys)
        .withColumn("_is_copy", F.expr(chunks.is_copy))
        .filter("NOT _is_copy")
        .select(*df.columns, *maxima)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add the 1-based row number within each group as the bigint column ``name``."""
    return with_running_sum(df, keys, order, **{name: "1"})


def collapse_consecutive(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each run of consecutive rows with the same non-null ``value_col`` to its first row.

    Adds ``stretch_rows``, the run length, and ``stretch_end``, the first ``order`` column of the
    row after the run (null for a group's last run). Duplicates on ``keys`` and ``order`` count once.
    """
    chunks = Chunks(df, keys, order)
    window = chunks.window
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    runs = (
        chunks.thinned_rows()
        .selectExpr(
            "*",
            f"{chunks.is_copy} AS _is_copy",
            f"lag({value_col}) OVER ({window}) IS DISTINCT FROM {value_col} AS _is_change",
        )
        .filter("NOT _is_copy")
        .selectExpr(
            "*",
            f"row_number() OVER ({window}) AS _row",
            f"count(*) OVER ({unbounded_window}) AS _chunk_rows",
        )
        .filter("_is_change")
        .selectExpr(
            *df.columns,
            f"coalesce(lead(_row) OVER ({window}), _chunk_rows + 1) - _row AS stretch_rows",
            f"lead({order[0]}) OVER ({window}) AS stretch_end",
            "_row = 1 AS _opens_chunk",
        )
    )
    if chunks.any_split:
        split_groups = F.broadcast(
            chunks.split_groups().withColumn("_is_split", F.lit(True))
        )
        at_boundary = "_is_split IS NOT NULL AND (_opens_chunk OR stretch_end IS NULL)"
        runs = materialize(join_lookup(runs, split_groups, keys))
        merged_runs = _merge_across_chunks(
            runs.filter(at_boundary), df.columns, keys, order, value_col
        )
        runs = runs.filter(f"NOT ({at_boundary})").unionByName(
            merged_runs, allowMissingColumns=True
        )
    return runs.select(*df.columns, "stretch_rows", "stretch_end")


def _with_running_aggregate(
    agg_func: str,
    exprs: dict[str, str],
    chunks: Chunks,
    chunked: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Compute a running aggregate per chunk and merge in the carry-over from preceding chunks."""
    agg_exprs = {name: f"{agg_func}({expr})" for name, expr in exprs.items()}
    running_exprs = {
        name: f"{expr} OVER ({chunks.window} {_RUNNING_FRAME})"
        for name, expr in agg_exprs.items()
    }
    if chunks.any_split:
        carry_window = (
            f"PARTITION BY {', '.join(keys)} ORDER BY {CHUNK} {_RUNNING_FRAME}"
        )
        carry_over = (
            chunks.split_rows()
            .groupBy(*keys, CHUNK)
            .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
            .selectExpr(
                *keys,
                f"{CHUNK} + 1 AS {CHUNK}",
                *(
                    f"{agg_func}({name}) OVER ({carry_window}) AS _carried_{name}"
                    for name in agg_exprs
                ),
            )
        )
        # Safe to broadcast: at most two rows per chunk boundary, and the boundary count is capped.
        chunked = join_lookup(chunked, F.broadcast(carry_over), [*keys, CHUNK])
        running_exprs = {
            name: _CARRY_MERGE_EXPRS[agg_func].format(
                own=expr, carried=f"_carried_{name}"
            )
            for name, expr in running_exprs.items()
        }
    return chunked.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in running_exprs.items())
    )


def _merge_across_chunks(
    boundary_runs: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Merge runs that span chunk boundaries, given the first and last run of each chunk."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    sort_key = f"struct({', '.join(order)})"
    return (
        boundary_runs.selectExpr(
            *columns,
            "stretch_rows",
            f"coalesce(stretch_end, lead({order[0]}) OVER ({window})) AS stretch_end",
            f"_opens_chunk AND lag({value_col}) OVER ({window}) <=> {value_col} AS _continues",
        )
        .withColumn(
            "_stretch",
            F.expr(f"count_if(NOT _continues) OVER ({window} {_RUNNING_FRAME})"),
        )
        .groupBy(*keys, "_stretch")
        .agg(
            F.expr(f"min_by(struct({', '.join(columns)}), {sort_key}) AS _first"),
            F.expr("sum(stretch_rows) AS stretch_rows"),
            F.expr(f"max_by(stretch_end, {sort_key}) AS stretch_end"),
        )
        .select("_first.*", "stretch_rows", "stretch_end")
    )
