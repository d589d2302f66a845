"""Range partitioning of skewed groups into chunks that window functions can process in parallel.

A window processes each group in a single task, which fails when one machine or site holds a third
of a table. Fixed time buckets only move the skew to the busiest hour. Instead, a small sample
identifies oversized groups and selects some of their rows as boundaries. A chunk contains the rows
after one boundary, up to and including the next. Every row belongs to exactly one chunk regardless
of the boundaries chosen, so sampling affects load balance but never results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftloom.operators.combine import join_lookup
from shiftloom.storage.intermediate import materialize

CHUNK = "_chunk"

MIN_CHUNK_ROWS_SETTING = "spark.shiftloom.minChunkRows"
_DEFAULT_MIN_CHUNK_ROWS = 50_000

# A chunk is at most about half the size of an average shuffle partition. The boundary count thus
# depends on the session config rather than the data, which bounds the sample and broadcast sizes.
_BOUNDARIES_PER_PARTITION = 2
_MIN_TARGET_BOUNDARIES = 16_384
_SAMPLES_PER_CHUNK = 16


def rows_per_chunk(spark: SparkSession, row_count: int) -> int:
    """Return the target chunk size for a table with ``row_count`` rows."""
    min_rows = int(
        spark.conf.get(MIN_CHUNK_ROWS_SETTING, None) or _DEFAULT_MIN_CHUNK_ROWS
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min_rows,
        row_count
        // max(_MIN_TARGET_BOUNDARIES, _BOUNDARIES_PER_PARTITION * partitions),
    )


class Chunks:
    """The rows of ``df``, grouped by ``keys`` and split into chunks by ascending ``order`` columns.

    ``df`` is counted and sampled eagerly, so it should be a materialized table or a simple view
    of one.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._rows = df
        self._keys = list(keys)
        self._order = list(order)
        self._most_cuts = 0
        row_count = df.count()
        chunk_size = rows_per_chunk(df.sparkSession, row_count)
        if row_count > chunk_size:
            # Materialize the boundaries so they stay the same across task retries.
            self._cuts = materialize(self._sample_cuts(chunk_size))
            self._bounds, self._most_cuts = self._fetch_bounds()

    @property
    def any_split(self) -> bool:
        """Whether any group was large enough to be split."""
        return self._most_cuts > 0

    @property
    def window(self) -> str:
        """The window specification that partitions by group and chunk and sorts by ``order``."""
        return f"PARTITION BY {', '.join(self._keys)}, {CHUNK} ORDER BY {', '.join(self._order)}"

    @property
    def is_copy(self) -> str:
        """A window expression that is true when a row has the same sort key as the previous row."""
        return " AND ".join(
            f"lag({name}) OVER ({self.window}) <=> {name}" for name in self._order
        )

    def all_rows(self) -> DataFrame:
        """Return every row with its zero-based chunk index within its group."""
        return self._number(self._rows, "left")

    def thinned_rows(self) -> DataFrame:
        """Like :meth:`all_rows`, but deduplicate rows that tie with a boundary.

        Identical rows cannot be split across chunks. However, a row with enough duplicates to
        overload a task is itself sampled as a boundary, so those duplicates are dropped before
        the shuffle.
        """
        if not self.any_split:
            return self.all_rows()
        boundaries = F.broadcast(self._bounds.select(*self._keys, F.inline("_bounds")))
        interior_rows = join_lookup(
            self._rows, boundaries, self._keys + self._order, "left_anti"
        )
        return self._number(interior_rows, "left").unionByName(self._cuts)

    def split_rows(self) -> DataFrame:
        """Like :meth:`all_rows`, but only for groups that were split."""
        return self._number(self._rows, "inner")

    def split_groups(self) -> DataFrame:
        """Return the keys of the groups that were split."""
        return self._bounds.select(self._keys)

    def cut_rows(self) -> DataFrame:
        """Return the boundary rows, each with the index of the chunk it ends."""
        return self._cuts

    def _sample_cuts(self, chunk_size: int) -> DataFrame:
        stride = min(_SAMPLES_PER_CHUNK, chunk_size)
        over_clause = f"OVER (PARTITION BY {', '.join(self._keys)} ORDER BY {', '.join(self._order)})"
        return (
            self._rows.sample(stride / chunk_size, seed=0)
            .selectExpr("*", f"row_number() {over_clause} % {stride} = 0 AS _is_picked")
            .filter("_is_picked")
            .selectExpr(
                "*",
                f"dense_rank() {over_clause} - 1 AS {CHUNK}",
                f"rank() {over_clause} = row_number() {over_clause} AS _is_first_of_tie",
            )
            .filter("_is_first_of_tie")
            .select(*self._rows.columns, CHUNK)
        )

    def _fetch_bounds(self) -> tuple[DataFrame, int]:
        """Return each group's sorted boundaries as plan constants, and the max count per group."""
        sorted_bounds = F.sort_array(F.collect_list(F.struct(*self._order))).alias(
            "_bounds"
        )
        bounds = self._cuts.coalesce(1).groupBy(self._keys).agg(sorted_bounds)
        # Arrow rejects a null struct that has non-nullable fields.
        nullable_type = bounds.schema.toNullable()["_bounds"].dataType
        bounds = bounds.withColumn("_bounds", F.col("_bounds").cast(nullable_type))
        arrow_table = bounds.toArrow()
        max_boundaries = max(map(len, arrow_table["_bounds"]), default=0)
        return (
            bounds.sparkSession.createDataFrame(arrow_table, bounds.schema),
            max_boundaries,
        )

    def _number(self, df: DataFrame, how: str) -> DataFrame:
        chunked = df.withColumn(CHUNK, F.lit(0))
        if not self.any_split:
            return chunked
        chunked = join_lookup(chunked, F.broadcast(self._bounds), self._keys, how)
        # Binary search for the chunk index: the number of boundaries before the row in its group.
        for bit in reversed(range(self._most_cuts.bit_length())):
            step = 1 << bit
            past_bound = (
                f"get(_bounds, {CHUNK} + {step - 1}) < struct({', '.join(self._order)})"
            )
            chunked = chunked.withColumn(
                CHUNK, F.expr(f"{CHUNK} + IF({past_bound}, {step}, 0)")
            )
        return chunked.drop("_bounds")
