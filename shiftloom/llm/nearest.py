"""Nearest neighbours by inner product, with query-aware collision counting (Huang et al., 2015).

Vectors are hash-partitioned into shards of bounded size. Each shard's index holds one sorted array
per random projection. The search centres a window on the query's projection in each array and
widens all windows iteratively, which simulates rehashing with wider buckets (virtual rehashing).
A vector that falls in enough windows is verified by computing its exact inner product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shiftloom.llm.tables import get_shuffle_partitions
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

_QUERIES_PER_BLOCK = range(64, 4096)
_INITIAL_RADIUS = 0.5
_CELL_KEY = ("dimensions", "shard", "block")


def _binomial_quantile(trials: int, probability: float, quantile: float) -> int:
    pmf = reduce(np.convolve, [[1 - probability, probability]] * trials, np.ones(1))
    return min(trials, int((pmf.cumsum() <= quantile).sum()))


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Index and search settings."""

    neighbours: int = 20
    recall: float = 0.92
    """Minimum probability, on any dataset, that a true neighbour is verified and returned."""
    projections: int = 96
    window: float = 1.3
    """Window half-width, as a multiple of the search radius."""
    growth: float = 1.25
    """Factor by which the search radius grows in each iteration."""
    shard_rows: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if self.neighbours < 1 or self.growth <= 1 or self.threshold() < 1:
            raise ValueError(
                "needs a neighbour, growth above 1 and projections for the recall"
            )

    def threshold(self) -> int:
        """Return the collision count a vector within the radius reaches with high probability."""
        collision_prob = math.erf(self.window / math.sqrt(2))
        return _binomial_quantile(
            self.projections, collision_prob, 0.9 * (1 - self.recall)
        )

    def depth(self, shards: int) -> int:
        """Return a high-probability upper bound on a true neighbour's rank within its shard."""
        return 1 + _binomial_quantile(
            self.neighbours - 1, 1 / shards, 1 - 0.1 * (1 - self.recall)
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Return each query's neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision inner
    product, with ties broken by the smaller id. Each query is compared with vectors of the same
    dimension, excluding its own id. Rows with a null id are dropped, as are vectors that are null,
    all zero or contain a null or non-finite value. Rows are deduplicated by id, keeping the
    lexicographically greatest vector.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    spark = vectors.sparkSession
    num_queries = queries.count()
    shards = max(1, math.ceil(vectors.count() / config.shard_rows))
    target_blocks = math.ceil(2 * spark.sparkContext.defaultParallelism / shards)
    capped_blocks = min(target_blocks, num_queries // _QUERIES_PER_BLOCK.start)
    num_blocks = max(1, capped_blocks, math.ceil(num_queries / _QUERIES_PER_BLOCK.stop))

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")

    def replicate_to_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def group_by_cell(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        keyed_df = df.withColumn("shard", shard).withColumn("block", block)
        return keyed_df.repartition(get_shuffle_partitions(spark), *_CELL_KEY).groupBy(
            *_CELL_KEY
        )

    grouped_vectors = group_by_cell(
        vectors, hash_to_bucket(shards), replicate_to_buckets(num_blocks)
    )
    cells = grouped_vectors.cogroup(
        group_by_cell(queries, replicate_to_buckets(shards), hash_to_bucket(num_blocks))
    )
    schema = "query_id long, vec_id long, score double"
    candidates = cells.applyInArrow(
        lambda shard, block: _search(shard, block, config, shards), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= config.neighbours)


class CollisionIndex:
    """An index of sorted random projections for one shard.

    Vectors are scaled into the unit ball and mapped onto the unit sphere by appending a coordinate,
    which is 0 for queries. A larger inner product then corresponds to a smaller Euclidean distance.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        config: CollisionSearchConfig,
        shards: int = 1,
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._search = config
        self._threshold = config.threshold()
        self._depth = config.depth(shards)
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        shape = (config.projections, augmented.shape[1])
        directions = np.random.default_rng(config.seed).standard_normal(shape)
        self._directions = directions[:, :-1]
        projected = directions @ augmented.T
        order = np.argsort(projected, axis=1)
        # Offset the arrays into disjoint ranges and concatenate, so one binary search covers all.
        self._reach = np.linalg.norm(directions, axis=1).max()
        self._origins = 8 * self._reach * np.arange(config.projections)
        self._places = (
            np.take_along_axis(projected, order, 1) + self._origins[:, None]
        ).ravel()
        self._rows = memoryview(order.ravel().astype(np.min_scalar_type(len(ids))))

    def nearest(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top-k neighbours, in descending score order."""
        rows, scores = self.verified(query_id, query)
        k = self._search.neighbours
        if len(rows) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def verified(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and exact scores of the verified candidates.

        The search radius grows until there are enough candidates and it covers the top-scoring ones.
        """
        k = self._search.neighbours
        norm = np.hypot.reduce(query, initial=0)
        centres = self._directions @ (query / norm) + self._origins
        left = right = np.searchsorted(self._places, centres)
        collisions = np.zeros(len(self._ids), np.int64)
        is_pending = self._ids != query_id
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        radius, stop_radius = 0.0, math.inf
        while radius < stop_radius and is_pending.any():
            radius = min(
                max(radius * self._search.growth, _INITIAL_RADIUS), stop_radius
            )
            half_width = min(radius * self._search.window, 3 * self._reach)
            start, end = np.searchsorted(
                self._places, [centres - half_width, centres + half_width]
            )
            colliding_rows = self._entries(
                np.append(start, right), np.append(left, end)
            )
            collisions += np.bincount(colliding_rows, minlength=len(collisions))
            left, right = start, end

            candidates = np.flatnonzero(is_pending & (collisions >= self._threshold))
            is_pending[candidates] = False
            rows = np.concatenate([rows, candidates])
            scores = np.concatenate(
                [scores, np.einsum("ij,j", self._vectors.take(candidates, 0), query)]
            )
            if len(rows) >= k:
                cosine = (
                    np.partition(scores, -self._depth)[-self._depth]
                    / self._scale
                    / norm
                )
                stop_radius = math.sqrt(max(0, 2 - 2 * cosine))
        return rows, scores

    def _entries(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slices = [
            self._rows[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.frombuffer(b"".join(slices), self._rows.format)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        is_finite
        & F.exists("embedding", lambda x: x != 0)
        & F.col("vec_id").isNotNull()
    )
    by_id = df.filter(is_valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    deduped = by_id.agg(F.max("embedding").alias("embedding"))
    return deduped.withColumn("dimensions", F.size("embedding"))


def _search(
    vectors: pa.Table, queries: pa.Table, config: CollisionSearchConfig, shards: int
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(vectors) and len(queries):
        index = CollisionIndex(*_to_ids_and_matrix(vectors), config, shards)
        for query_id, query in zip(*_to_ids_and_matrix(queries)):
            ids, scores = index.nearest(query_id, query)
            results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)
