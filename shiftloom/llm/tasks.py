"""Run NumPy code on Arrow batches, per partition or per group of rows."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

T = TypeVar("T")
Record = dict[str, Any]
Columns = Mapping[str, Any]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if n_rows := len(next(iter(columns.values()), ())):
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
                }
                yield pa.RecordBatch.from_pydict(
                    {**null_columns, **columns}, arrow_schema
                )
        # Python workers are reused and would otherwise retain their peak memory in later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Record], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row. Intended for rows that each represent a large unit of work."""
    return map_partitions(
        df,
        lambda batches: (
            columns for row in iter_records(batches) for columns in func(row)
        ),
        schema,
    )


def map_runs(
    df: DataFrame,
    key_col: str,
    func: Callable[[int, Iterator[Record]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each run of rows with equal ``key_col`` through ``func``; partitions must be sorted."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key, group in groupby(iter_records(batches), itemgetter(key_col)):
            yield from func(key, group)

    return map_partitions(df, process_partition, schema)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield each row of the Arrow batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def batch_by_bytes(rows: Iterable[Record], target_bytes: int) -> Iterator[list[Record]]:
    """Group rows into batches with a total ``payload`` size of about ``target_bytes``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row["payload"])
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def rows_to_columns(rows: list[Record]) -> Columns:
    """Convert rows with the same fields to a dict of columns."""
    return {name: [row[name] for row in rows] for name in (rows[0] if rows else ())}


def broadcast(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object with its class definition, so executors do not need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
