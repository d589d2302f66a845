"""Input and intermediate table helpers for the corpus operators. None run Python on executors."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftloom.storage.folders import shared_root
from shiftloom.storage.intermediate import materialize

Materializer = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Once a step's result is materialized, its shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches and Parquet pages use off-heap buffers, and executors do not release that
    # memory. By default a page buffers at least 100 values, regardless of their size.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    # A scan holds a batch of texts in one array, and large arrays make the heap grow.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
_SMALL_BYTES_PER_CORE = 4 << 20


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(F.col("doc_id").isNotNull())


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, the only columns most operators need."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return repartition_if_small(drop_null_doc_ids(docs)).select(
        doc_id, to_utf8_bytes().alias("text")
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` if the table is too small to give every core an input split."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        docs.repartition(n_cores, "doc_id")
        if size_bytes < n_cores * _SMALL_BYTES_PER_CORE
        else docs
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss and outlives the operator."""
    with configured(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


@contextmanager
def scratch() -> Iterator[Materializer]:
    """Yield a function like :func:`store` whose temporary tables are deleted on exit."""
    with ExitStack() as cleanup:

        def materialize_temp(df: DataFrame) -> DataFrame:
            spark = df.sparkSession
            with configured(spark, _STEP_SETTINGS):
                table = shared_root(spark).write_new(
                    "step", lambda target: df.write.parquet(target.path)
                )
            cleanup.callback(table.remove)
            return spark.read.schema(df.schema).parquet(table.path)

        yield materialize_temp


def oversample_by_hash(df: DataFrame, order: Column, sample_size: int) -> DataFrame:
    """Return about twice ``sample_size`` rows, those with the smallest values of the hash ``order``.

    Applying this before a top-N by ``order`` avoids collecting N rows from every partition.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return df if fraction >= 1 else df.filter(order < int((2 * fraction - 1) * 2**63))


def split_for_broadcast(
    df: DataFrame, row_size: Column, max_size: int
) -> Iterator[DataFrame]:
    """Split distinct rows into one or more chunks small enough to broadcast.

    Each chunk is verified to have a total ``row_size`` of at most ``max_size``, or a single row.
    """
    pending = [(df, 0)]
    while pending:
        chunk, depth = pending.pop()
        n_rows, total_size = chunk.agg(
            F.count("*"), F.coalesce(F.sum(row_size), F.lit(0))
        ).first()
        if n_rows <= 1 or total_size <= max_size:
            yield chunk
        else:
            n_buckets = math.ceil(1.25 * total_size / max_size)
            bucket = F.pmod(
                F.xxhash64(F.lit(depth), F.to_json(F.struct("*"))), F.lit(n_buckets)
            )
            pending += [
                (chunk.filter(bucket == bucket_id), depth + 1)
                for bucket_id in range(n_buckets)
            ]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    with ExitStack() as cleanup:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                cleanup.callback(spark.conf.unset, key)
            else:
                cleanup.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield
