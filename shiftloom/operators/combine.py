"""DataFrame join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table of per-key values using null-safe equality.

    Use this wherever the join key may be skewed. Spark broadcasts the lookup table if it is small
    enough, and otherwise splits the hot key across tasks. That skew join optimization requires
    both sides to come directly from a shuffle, which is not the case in a plain join to an
    aggregate on the same keys. The null-safe comparison forces a separate shuffle for the join.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(aliases), F.expr(join_condition), how)
    return joined.drop(*aliases.values())
