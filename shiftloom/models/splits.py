"""Deterministic train/test splits that hold out 20% of the runs.

Runs are assigned by a hash of ``seq``. Unlike a random number generator, this gives the same
split regardless of file layout or task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.operators.combine import join_lookup
from shiftloom.operators.ordered import with_row_number
from shiftloom.storage.intermediate import materialize

SEED = 42
RUNS_PER_TEST_RUN = 5

_SPLIT_HASH = f"xxhash64(seq, {SEED})"
_HASH_BUCKET_WIDTH = 2**64 // 1024


def random_split(runs: DataFrame) -> DataFrame:
    """Add ``is_test``, true for about 20% of the runs. Requires no shuffle."""
    return runs.withColumn(
        "is_test", F.expr(f"pmod({_SPLIT_HASH}, {RUNS_PER_TEST_RUN}) = 0")
    )


def stratified_split(runs: DataFrame) -> DataFrame:
    """Add ``is_test``, true for exactly 20% (rounded) of each ``ended_in_breakdown`` class.

    The test set contains the runs with the smallest hashes. A histogram locates the hash bucket
    where each class reaches its quota, so only that bucket is ranked and the full input is never
    shuffled. ``runs`` is scanned three times and should be materialized.
    """
    label = "ended_in_breakdown"
    hashed = runs.selectExpr(
        "*", f"{_SPLIT_HASH} AS lot", f"lot div {_HASH_BUCKET_WIDTH} AS bucket"
    )
    boundaries = (
        hashed.groupBy(label, "bucket")
        .count()
        .selectExpr(
            "*",
            f"bigint(round(sum(count) OVER (PARTITION BY {label}) / {RUNS_PER_TEST_RUN})) AS quota",
            f"sum(count) OVER (PARTITION BY {label} ORDER BY bucket) - count AS taken",
        )
        .filter("quota > taken AND quota <= taken + count")
        .selectExpr(label, "bucket", "quota - taken AS still_needed")
    )
    # Both broadcast tables have at most two rows, one per class.
    boundary_runs = hashed.join(F.broadcast(boundaries), [label, "bucket"])
    boundary_runs = materialize(
        boundary_runs.select(label, "lot", "seq", "still_needed")
    )
    test_cutoffs = (
        with_row_number(boundary_runs, [label], ["lot", "seq"], "position")
        .filter("position = still_needed")
        .selectExpr(label, "struct(lot, seq) AS last_test_run")
    )
    return join_lookup(hashed, F.broadcast(test_cutoffs), [label]).selectExpr(
        *runs.columns, "(struct(lot, seq) <= last_test_run) IS TRUE AS is_test"
    )
