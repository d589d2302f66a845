"""Skew-safe operator tests: results match standard windows and joins, and hot keys are split."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shiftloom.operators import temporal
from shiftloom.operators.chunks import (
    CHUNK,
    MIN_CHUNK_ROWS_SETTING,
    Chunks,
    rows_per_chunk,
)
from shiftloom.operators.combine import join_lookup
from shiftloom.operators.ordered import (
    collapse_consecutive,
    with_previous,
    with_row_number,
    with_running_max,
    with_running_sum,
)
from shiftloom.operators.selection import top_k
from shiftloom.operators.temporal import asof_join, top_k_at_steps
from shiftloom.operators.throttle import with_firing_time
from tests.support.datasets import assert_same_rows, at, group_rows, collect_rows

WINDOW = "OVER (PARTITION BY key ORDER BY time, seq)"
KEY, ORDER = ["key"], ["time", "seq"]


@pytest.fixture(scope="module")
def events(spark):
    """Return events with hot keys (one null), rare keys, time ties and a heavily duplicated row."""
    return spark.range(0, 900, numPartitions=3).selectExpr(
        "IF(id >= 700, 350, id) AS seq",
        "CASE WHEN seq % 2 = 0 THEN 'hot' WHEN seq % 3 > 0 THEN string(seq % 41) END AS key",
        "pmod(hash(seq), 60) AS time",
        "IF(seq % 11 = 0, NULL, pmod(hash(seq, 1), 100) - 50) AS amount",
        "IF(time BETWEEN 20 AND 45, 0, pmod(hash(seq, 2), 2)) AS state",
    )


@pytest.fixture(params=[1, 40, 10_000], ids=["every row cut", "some cuts", "no cuts"])
def chunk_rows(request, configure):
    configure(MIN_CHUNK_ROWS_SETTING, request.param)


@pytest.mark.usefixtures("chunk_rows")
class TestOrderedOperators:
    def test_previous(self, events):
        expected = events.distinct().selectExpr("*", f"lag(amount) {WINDOW} AS before")
        actual = with_previous(events, KEY, ORDER, before="amount")
        assert_same_rows(collect_rows(actual), collect_rows(expected))

    def test_running_sum(self, events):
        unique_events = events.filter("seq != 350")
        expected = unique_events.selectExpr(
            "*", f"coalesce(sum(amount) {WINDOW}, 0) AS level"
        )
        actual = with_running_sum(unique_events, KEY, ORDER, level="amount")
        assert_same_rows(collect_rows(actual), collect_rows(expected))

    def test_running_max(self, events):
        expected = events.distinct().selectExpr("*", f"max(amount) {WINDOW} AS peak")
        actual = with_running_max(events, KEY, ORDER, peak="amount")
        assert_same_rows(collect_rows(actual), collect_rows(expected))

    def test_row_number(self, events):
        expected = events.selectExpr("*", f"row_number() {WINDOW} AS place")
        assert_same_rows(
            collect_rows(with_row_number(events, KEY, ORDER, "place")),
            collect_rows(expected),
        )

    def test_collapse_consecutive(self, events):
        expected = []
        for rows in group_rows(
            collect_rows(events.distinct().orderBy(ORDER)), "key"
        ).values():
            for prev_row, row in zip([None, *rows], rows):
                if prev_row and prev_row["state"] == row["state"]:
                    expected[-1]["stretch_rows"] += 1
                    continue
                if prev_row:
                    expected[-1]["stretch_end"] = row["time"]
                expected.append({**row, "stretch_rows": 1, "stretch_end": None})
        assert_same_rows(
            collect_rows(collapse_consecutive(events, KEY, ORDER, "state")), expected
        )


def test_chunk_size_is_bounded_with_skewed_keys_times_and_duplicates(spark, configure):
    configure(MIN_CHUNK_ROWS_SETTING, 1000)
    skewed_df = spark.range(120_000).selectExpr(
        "IF(id % 4 = 0, 0, id) AS seq",
        "IF(seq % 4 = 3, seq, -1) AS key",
        "IF(seq % 4 = 1, 500, seq % 1000) AS time",
    )
    chunk_sizes = (
        Chunks(skewed_df, KEY, ORDER).thinned_rows().groupBy("key", CHUNK).count()
    )
    max_chunk_size, total_rows = chunk_sizes.select(
        F.max("count"), F.sum("count")
    ).first()
    assert max_chunk_size < 2500
    assert total_rows == skewed_df.distinct().count()


def test_chunks_shrink_as_shuffle_partitions_are_added(spark, configure):
    configure("spark.sql.shuffle.partitions", 200_000)
    assert rows_per_chunk(spark, 10**12) == 2_500_000
    assert rows_per_chunk(spark, 10**6) == 50_000


def test_only_chunk_boundaries_are_collected(events, configure, monkeypatch):
    configure(MIN_CHUNK_ROWS_SETTING, 40)
    schemas, to_arrow = [], type(events).toArrow
    monkeypatch.setattr(
        type(events), "toArrow", lambda df: schemas.append(df.dtypes) or to_arrow(df)
    )
    assert Chunks(events, KEY, ORDER).any_split
    assert schemas == [
        [("key", "string"), ("_bounds", "array<struct<time:int,seq:bigint>>")]
    ]


def test_join_lookup_allows_aqe_skew_join_when_broadcast_is_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 > 0, 0, id) AS key"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), KEY)
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("trim_threshold", [1000, 2])
def test_top_k(events, configure, trim_threshold):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", trim_threshold)
    expected = events.selectExpr("*", f"row_number() {WINDOW} AS place").filter(
        "place <= 5"
    )
    assert_same_rows(
        collect_rows(top_k(events, KEY, ORDER, 5, "place")), collect_rows(expected)
    )


@pytest.mark.parametrize("match", ["at_or_before", "before", "at_or_after"])
def test_asof_join(events, configure, match):
    configure(MIN_CHUNK_ROWS_SETTING, 40)
    timestamp_expr = "TIMESTAMP_NTZ '2025-03-09 02:00:00' + time * INTERVAL 1 SECOND"
    probes = events.filter("seq % 7 = 0").selectExpr(
        "key", "seq AS probe", f"{timestamp_expr} AS asked"
    )
    facts = events.filter("seq % 10 < 2").selectExpr(
        "key", f"{timestamp_expr} AS known", "seq", "amount"
    )
    is_candidate, proximity = {
        "at_or_before": (lambda gap: gap <= timedelta(), lambda gap: gap),
        "before": (lambda gap: gap < timedelta(), lambda gap: gap),
        "at_or_after": (lambda gap: gap >= timedelta(), lambda gap: -gap),
    }[match]
    facts_by_key = group_rows(collect_rows(facts), "key")
    expected = []
    for probe in collect_rows(probes.distinct()):
        gaps = [
            (fact["known"] - probe["asked"], fact)
            for fact in facts_by_key.get(probe["key"], [])
        ]
        candidates = [
            (proximity(gap), fact["seq"], fact)
            for gap, fact in gaps
            if is_candidate(gap)
        ]
        best_match = (
            max(candidates, key=lambda item: item[:2])[2]
            if candidates
            else dict.fromkeys(facts.columns)
        )
        expected.append({**best_match, **probe})
    assert_same_rows(
        collect_rows(asof_join(probes, facts, KEY, "asked", "known", match)), expected
    )


@pytest.mark.parametrize("last_step", [0, 16, 37])
def test_top_k_at_steps_returns_top_intervals_in_bounded_candidate_set(
    spark, last_step
):
    rng = random.Random(last_step)
    intervals = []
    for score in rng.sample(range(1000), 400):
        start = rng.randint(0, last_step)
        intervals.append(
            (1, score, start, rng.choice([None, rng.randint(start + 1, last_step + 1)]))
        )
    candidates = top_k_at_steps(
        spark.range(last_step + 1).selectExpr("1 AS key", "id AS step"),
        spark.createDataFrame(
            intervals, "key INT, score INT, first_step LONG, end_step LONG"
        ),
        KEY,
        ["score"],
        3,
        last_step,
    )
    by_step = group_rows(collect_rows(candidates), "step")
    for step in range(last_step + 1):
        active_scores = sorted(
            s for _, s, start, end in intervals if start <= step < (end or 99)
        )
        scores = sorted(row["score"] for row in by_step[step])
        assert scores[:3] == active_scores[:3]
        assert (
            len(set(scores) & set(active_scores))
            == len(scores)
            <= 3 * (last_step.bit_length() + 1)
        )


def test_top_k_at_steps_avoids_broadcast_and_scales_partitions_with_point_count(
    spark, monkeypatch
):
    monkeypatch.setattr(temporal, "_CANDIDATES_PER_TASK", 100)
    points = spark.range(64).selectExpr("id div 64 AS key", "id AS step")
    intervals = points.selectExpr(
        "key", "-step AS score", "step AS first_step", "step + 9 AS end_step"
    )
    default_df = top_k_at_steps(points, intervals, KEY, ["score"], 3, 63)
    repartitioned_df = top_k_at_steps(
        points, intervals, KEY, ["score"], 3, 63, point_count=64
    )
    assert sorted(repartitioned_df.collect()) == sorted(default_df.collect())
    assert "Broadcast" not in default_df._jdf.queryExecution().executedPlan().toString()
    assert repartitioned_df.rdd.getNumPartitions() == 13


def test_throttle_fires_immediately_then_at_most_once_per_cooldown(spark):
    seconds = [0, 3, 5, 30, 31, 44, 200]
    df = spark.createDataFrame(
        [(1, at(s)) for s in seconds], "key INT, time TIMESTAMP_NTZ"
    )
    actual = with_firing_time(df, "key", "time", 15).orderBy("time").collect()
    assert [row.fired_at for row in actual] == [
        at(s) for s in [0, 15, 15, 30, 45, 45, 200]
    ]


def test_throttle_matches_an_event_by_event_replay(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rng, expected = random.Random(3), []
    for key in range(6):
        time, fired_at = at(), None
        for _ in range(300):
            gaps = [0, 1e-6, 7, rng.expovariate(1 / (1 + 3 * key))]
            time += timedelta(seconds=rng.choice(gaps))
            if fired_at is None or time > fired_at:
                fired_at = (
                    max(fired_at + timedelta(seconds=7), time) if fired_at else time
                )
            expected.append({"key": key, "time": time, "fired_at": fired_at})
    df = spark.createDataFrame(expected, "key INT, time TIMESTAMP_NTZ")
    assert_same_rows(collect_rows(with_firing_time(df, "key", "time", 7)), expected)
