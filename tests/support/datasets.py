"""Helpers for building input table directories and comparing results with expected rows."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftloom.sources.feeds import FEEDS, MESSAGE_SCHEMA
from shiftloom.sources.tables import InputTables, history_table, message_table

START = datetime(2025, 3, 8)


def at(seconds=0, **kwargs):
    """Return the timestamp at the given offset from the start of the synthetic data."""
    return START + timedelta(seconds=seconds, **kwargs)


def event(seq, time, site_id=1, **fields):
    """Build a history row. Omitted fields are written as null."""
    return {
        "seq": seq,
        "site_id": site_id,
        "event_time": time,
        "ingested_at": time,
        **fields,
    }


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    path: Path

    @classmethod
    def create(cls, spark, path):
        dataset = cls(spark, path)
        for feed in FEEDS:
            dataset.add_history(feed, [])
            dataset.add_messages(feed, [])
        return dataset

    @property
    def tables(self):
        return InputTables(self.spark, str(self.path))

    def add_history(self, feed, rows):
        self._add(history_table(feed), feed.history_schema, rows)

    def add_messages(self, feed, rows):
        self._add(message_table(feed), MESSAGE_SCHEMA, rows)

    def history(self, feed):
        return pq.read_table(self.path / history_table(feed)).to_pylist()

    def messages(self, feed):
        return pq.read_table(self.path / message_table(feed)).to_pylist()

    def run(self, query):
        return collect_rows(query(self.spark, str(self.path)))

    def sql(self, statement):
        with duckdb.connect() as connection:
            for table in (
                table_name(feed)
                for feed in FEEDS
                for table_name in (history_table, message_table)
            ):
                connection.register(Path(table).stem, pq.read_table(self.path / table))
            return connection.sql(statement).to_arrow_table()

    def _add(self, table, schema, rows):
        table_dir = self.path / table
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(schema))
        )
        # Write and then rename atomically so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / "_partial")
        (table_dir / "_partial").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )


def collect_rows(df):
    return df.toArrow().to_pylist()


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def group_rows(rows, *columns):
    """Group rows into a dict keyed by column value, or by a tuple for multiple columns."""
    groups = {}
    for row in rows:
        key = tuple(row[name] for name in columns)
        groups.setdefault(key if len(key) > 1 else key[0], []).append(row)
    return groups


def assert_same_rows(actual, expected):
    """Assert that both lists contain the same rows, ignoring order and float rounding error."""

    def sort_key(row):
        non_float_fields = [
            (name, value) for name, value in row.items() if not isinstance(value, float)
        ]
        return repr(sorted(non_float_fields))

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx_row = {
            k: pytest.approx(v, 1e-9) if isinstance(v, float) else v
            for k, v in expected_row.items()
        }
        assert actual_row == approx_row, f"got {actual_row}, expected {expected_row}"
