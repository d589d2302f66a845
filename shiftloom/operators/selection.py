"""Latest-row and top-k selection per group.

Each operator reduces its input partitions before the shuffle, so a hot key is never fully shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.functions.times import epoch_seconds

EVENT_ORDER = ("event_time", "seq")

_SALT_BUCKETS = 256


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return one row per group, with the ``columns`` of its latest row by ``order``."""
    latest_row = F.expr(
        f"max_by(struct({', '.join(columns)}), struct({', '.join(order)})) AS _last"
    )
    return rows.groupBy(*keys).agg(latest_row).select(*keys, "_last.*")


def get_latest_per_key(
    events: DataFrame, columns: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Group by ``columns`` and return the ``event_time`` and ``seq`` of each group's latest event.

    Both are packed into one number so that Spark can use hash aggregation, whereas :func:`latest`
    requires a sort. Use this to pre-aggregate a long history when ``columns`` has low cardinality.
    ``agg_exprs`` maps output column names to additional SQL aggregates.
    """
    scaled_seconds = "CAST(_seconds AS DECIMAL(13, 0)) * 1E20BD"
    return (
        events.withColumn("_seconds", epoch_seconds("event_time"))
        .groupBy(*columns)
        .agg(
            F.expr("max(event_time) AS event_time"),
            F.expr("max(_seconds) AS _seconds"),
            F.expr(f"max({scaled_seconds} + seq) AS _position"),
            *(F.expr(expr).alias(name) for name, expr in agg_exprs.items()),
        )
        .selectExpr(
            *columns,
            "event_time",
            f"bigint(_position - {scaled_seconds}) AS seq",
            *agg_exprs,
        )
    )


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each group, sorted by the SQL expressions in ``order``.

    If ``rank_col`` is given, the 1-based rank is added under that name.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")

    def filter_top_k(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(order)})"
        return df.withColumn("_rank", F.expr(rank_expr)).filter(f"_rank <= {k}")

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark only applies small group limits before the shuffle, so pre-filter per salt bucket.
        salted = rows.withColumn(
            "_salt", F.expr(f"spark_partition_id() % {_SALT_BUCKETS}")
        )
        rows = filter_top_k(salted, [*keys, "_salt"]).drop("_salt")
    top_rows = filter_top_k(rows, keys)
    return (
        top_rows.withColumnRenamed("_rank", rank_col)
        if rank_col
        else top_rows.drop("_rank")
    )
