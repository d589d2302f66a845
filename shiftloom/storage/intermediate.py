"""Materialize intermediate results as Parquet tables under ``spark.checkpoint.dir``.

Unlike a cache, these tables survive executor loss. Downstream steps also benefit from column
pruning, and Spark can choose join strategies from the actual table size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame

from shiftloom.session import run_concurrently
from shiftloom.storage.folders import Folder, shared_root

_scope: ContextVar[list[Folder] | None] = ContextVar(
    "intermediate_tables", default=None
)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to shared storage and return a DataFrame that reads them back.

    The table is deleted when the enclosing :func:`intermediate_scope` exits, or at application
    exit if there is no scope.
    """
    spark, scope = rows.sparkSession, _scope.get()
    table = shared_root(spark).write_new(
        "intermediate", lambda target: rows.write.parquet(target.path)
    )
    if scope is None:
        table.remove_at_exit()
    else:
        scope.append(table)
    return spark.read.schema(rows.schema).parquet(table.path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def intermediate_scope() -> Iterator[None]:
    """Delete tables materialized in this scope on exit. Long-running jobs use one scope per step."""
    tables: list[Folder] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.remove()
