"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Compute each shingle's document frequency and sort each set from rarest to most common. Similar
   sets must share a *prefix* token, so prefix filtering prunes the many sets that share none.
2. Deduplicate identical sets and split the remainder into bounded *chunks*. Sets with the same
   minimum shared token form a *family* and are chunked together, which co-locates near-duplicates.
3. Pair two chunks into a *cell* if their prefixes share a token. Each task joins a cell's sets (see
   :mod:`shiftloom.llm.set_index`) and emits link counts and a spanning forest instead of all pairs.

A very large family of near-duplicates would produce a quadratic number of cells. Unless link counts
are requested, its chunks are first joined with its most central set. Sets connected to that centre
then need no further comparison with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.llm.arrays import (
    to_arrow_lists,
    factorize_rows,
    list_sums,
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
    argsort_rows,
    is_run_start,
    unpack_and_concat,
)
from shiftloom.llm.blocks import (
    KeyedValues,
    WordBlock,
    map_blocks,
    reduce_keys,
    build_word_blocks,
)
from shiftloom.llm.components import connected_components, with_components
from shiftloom.llm.set_index import TokenSet, join_sets, min_overlap, min_partner_size
from shiftloom.llm.tables import (
    Materializer,
    drop_null_doc_ids,
    scratch,
    get_shuffle_partitions,
    store,
)
from shiftloom.llm.tasks import Columns, Record, map_records
from shiftloom.llm.words import shingles
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.session import register_module_by_value

register_module_by_value(__name__)

_SETS_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, family long, shared binary,"
    " prefix array<long>, short_prefix int, centrality double"
)
_MEMBER_COLUMNS = ("n_shingles", "doc_id", "digest", "copies", "shared")
_FOREST_SCHEMA = "digest binary, a long, b long, n_links long"
_LARGE_FAMILY_CHUNKS = 8


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings. Documents are linked if ``100 * intersection >= similarity_percent * union``.

    A document's set holds its distinct shingles of ``shingle_words`` words, or the whole text if it
    is shorter. Words are sequences of non-whitespace characters, with A-Z lower-cased.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    chunk_shingles: int = 100_000
    """Target number of shingles per chunk. Bounds task memory and does not affect results."""

    def __post_init__(self) -> None:
        if not 0 < self.similarity_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "similarity_percent must be 1 to 100, and shingle_words positive"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    A text without words links to nothing. ``count_links`` adds ``n_links``, the number of other
    rows that a row links to, which takes work quadratic in a group's distinct near copies.
    """
    with scratch() as keep:
        sets, distinct_sets = _build_sets(docs, join, keep)
        grouped_sets, edges = distinct_sets, []
        if not count_links:
            grouped_sets, edges = _connect_large_families(distinct_sets, join, keep)
        cells = _build_chunk_pairs(keep(_build_chunks(grouped_sets, join)))
        forest = union_by_name(
            [
                keep(
                    map_records(
                        cells, partial(_build_spanning_forest, join), _FOREST_SCHEMA
                    )
                ),
                *edges,
            ]
        )
        nodes = distinct_sets.select("digest", "copies", F.col("doc_id").alias("node"))
        nodes = with_components(nodes, connected_components(forest, keep))
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS component_id",
        ]
        if count_links:
            link_counts = forest.groupBy("digest").agg(
                F.sum("n_links").alias("n_links")
            )
            nodes = nodes.join(link_counts, "digest", "left")
            columns.append("coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links")
        candidates = join_lookup(sets.filter("digest IS NOT NULL"), nodes, ["digest"])
        return store(
            union_by_name([candidates, sets.filter("digest IS NULL")]).selectExpr(
                *columns
            )
        )


def find_similar_pairs(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return similar pairs as ``doc_id``, a greater ``other_id`` and their ``similarity``.

    Documents with identical sets are represented by the smallest id, which is paired with the rest.
    """
    with scratch() as keep:
        sets, distinct_sets = _build_sets(docs, join, keep)
        cells = _build_chunk_pairs(keep(_build_chunks(distinct_sets, join)))
        schema = "doc_id long, other_id long, similarity double"
        other_docs = sets.select("digest", F.col("doc_id").alias("other_id"))
        identical_pairs = distinct_sets.join(other_docs, "digest").select(
            "doc_id", "other_id", F.lit(1.0)
        )
        pairs = map_records(cells, partial(_emit_pairs, join), schema).union(
            identical_pairs
        )
        return store(pairs.filter("doc_id < other_id"))


def remove_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """``docs`` with only the smallest id of each group; rows that share that id all stay."""
    groups = find_near_duplicate_groups(docs, join)
    duplicate_ids = (
        groups.filter("doc_id > component_id")
        .select("doc_id")
        .distinct()
        .hint("shuffle_hash")
    )
    return drop_null_doc_ids(docs).join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_sets(
    docs: DataFrame, join: JaccardJoinConfig, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle sets of all rows, and the distinct sets that pass the prefix filter."""
    with scratch() as keep_temp:
        blocks = keep_temp(build_word_blocks(docs))
        doc_freqs = reduce_keys(
            blocks, partial(_count_document_frequencies, join), np.add, keep_temp
        )
        sets = keep(
            map_blocks(
                blocks,
                keep_temp(doc_freqs),
                partial(_build_ordered_sets, join),
                _SETS_SCHEMA,
            )
        )
    set_columns = [name for name in sets.columns if name not in ("doc_id", "digest")]
    distinct_sets = sets.filter("digest IS NOT NULL").groupBy("digest")
    distinct_sets = keep(
        distinct_sets.agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in set_columns),
        )
    )
    return sets, distinct_sets.withColumn("connected", F.lit(False))


def _connect_large_families(
    distinct_sets: DataFrame, join: JaccardJoinConfig, keep: Materializer
) -> tuple[DataFrame, list[DataFrame]]:
    """Move the sets connected to a large family's centre into a new family flagged ``connected``.

    Return the regrouped sets and the edges to each centre.
    """
    families = distinct_sets.groupBy("family").agg(
        F.sum("n_shingles").alias("volume"),
        F.max_by("digest", "centrality").alias("digest"),
    )
    large_families = keep(
        families.filter(F.col("volume") > _LARGE_FAMILY_CHUNKS * join.chunk_shingles)
    )
    if large_families.isEmpty():
        return distinct_sets, []
    centres = distinct_sets.join(large_families, "digest", "left_semi")
    centres = centres.select("family", F.struct(*_MEMBER_COLUMNS).alias("centre"))
    chunks = _build_chunks(
        distinct_sets.join(large_families, "family", "left_semi"), join
    ).select("family", "sets")
    cells = join_lookup(chunks, centres, ["family"]).repartition(
        get_shuffle_partitions(large_families.sparkSession)
    )
    edges = keep(map_records(cells, partial(_connect_to_centre, join), _FOREST_SCHEMA))
    regrouped_sets = distinct_sets.join(
        edges.select("digest", "b").distinct(), "digest", "left"
    ).withColumns(
        {"connected": F.col("b").isNotNull(), "family": F.xxhash64("family", "b")}
    )
    return regrouped_sets, [edges]


def _extract_shingle_sets(
    block: WordBlock, join: JaccardJoinConfig
) -> tuple[np.ndarray, ...]:
    """Return the block's distinct shingle hashes and distinct (document, shingle) index pairs."""
    hashes, sizes = shingles(block.word_hashes(), block.word_counts, join.shingle_words)
    unique_idx, inverse = factorize_rows(hashes)
    pairs = np.sort(list_parent_indices(sizes) << 32 | inverse)
    pairs = pairs[is_run_start(pairs)]
    return hashes[unique_idx], pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(join: JaccardJoinConfig, payload: bytes) -> KeyedValues:
    hashes, _, shingle_idx = _extract_shingle_sets(WordBlock.read(payload), join)
    return hashes, np.bincount(shingle_idx)


def _build_ordered_sets(
    join: JaccardJoinConfig, block_id: int, payload: bytes, replies: list[bytes]
) -> Iterator[Columns]:
    """Yield each set's size, plus its join columns if a prefix token also occurs in another row."""
    block = WordBlock.read(payload)
    percent = join.similarity_percent
    hashes, doc_idx, shingle_idx = _extract_shingle_sets(block, join)
    doc_freqs = unpack_and_concat(replies, 1)[0][shingle_idx]
    sizes = np.bincount(doc_idx, minlength=len(block.doc_ids))
    shared_sizes = list_sums(doc_freqs > 1, sizes)
    is_candidate = shared_sizes >= np.maximum(min_partner_size(sizes, percent), 1)
    yield {"doc_id": block.doc_ids[~is_candidate], "n_shingles": sizes[~is_candidate]}

    candidate_idx = np.flatnonzero(is_candidate[doc_idx])
    tokens = hashes[
        shingle_idx[
            candidate_idx[
                argsort_rows(doc_idx[candidate_idx], doc_freqs[candidate_idx])
            ]
        ]
    ]
    sizes, shared_sizes = sizes[is_candidate], shared_sizes[is_candidate]
    ends = sizes_to_offsets(sizes)[1:]
    token_sets = np.split(tokens, ends)[:-1]
    shared_sets = [
        token_set[-size:] for token_set, size in zip(token_sets, shared_sizes)
    ]
    prefix_lengths = shared_sizes - min_partner_size(sizes, percent) + 1
    yield {
        "doc_id": block.doc_ids[is_candidate],
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(token_set) for token_set in token_sets],
        "family": [token_set.min() for token_set in shared_sets],
        "centrality": list_sums(doc_freqs[candidate_idx], sizes) / sizes,
        "shared": [token_set.tobytes() for token_set in shared_sets],
        "prefix": to_arrow_lists(
            tokens[concat_ranges(ends - shared_sizes, prefix_lengths)], prefix_lengths
        ),
        # A shorter prefix is sufficient when matching against sets of equal or greater size.
        "short_prefix": np.maximum(
            shared_sizes - min_overlap(sizes, sizes, percent) + 1, 0
        ),
    }


def _build_chunks(distinct_sets: DataFrame, join: JaccardJoinConfig) -> DataFrame:
    num_chunks = F.ceil(F.sum("n_shingles") / join.chunk_shingles).alias("parts")
    chunk_id = F.xxhash64("family", F.pmod(F.xxhash64("digest"), "parts")).alias(
        "chunk"
    )
    short_prefix = F.slice("prefix", 1, F.col("short_prefix"))
    with_chunk_counts = join_lookup(
        distinct_sets, distinct_sets.groupBy("family").agg(num_chunks), ["family"]
    )
    return with_chunk_counts.groupBy(chunk_id, "family", "connected").agg(
        F.sort_array(F.collect_list(F.struct(*_MEMBER_COLUMNS))).alias("sets"),
        F.array_distinct(F.flatten(F.collect_list("prefix"))).alias("prefixes"),
        F.array_distinct(F.flatten(F.collect_list(short_prefix))).alias(
            "short_prefixes"
        ),
    )


def _build_chunk_pairs(chunks: DataFrame) -> DataFrame:
    """Return candidate chunk pairs as ``sets`` and ``probes``; self-joins have null ``probes``."""
    chunks = chunks.withColumn("unit", F.expr("IF(connected, family, chunk)"))
    short_prefix_tokens = chunks.select(
        F.col("unit").alias("a"), F.explode("short_prefixes").alias("token")
    )
    prefix_tokens = chunks.select(
        F.col("unit").alias("b"), F.explode("prefixes").alias("token")
    )
    candidate_pairs = (
        short_prefix_tokens.distinct()
        .join(prefix_tokens.distinct(), "token")
        .filter("a != b")
    )
    candidate_pairs = candidate_pairs.select(
        F.least("a", "b"), F.greatest("a", "b")
    ).toDF("unit", "other_unit")
    sets = chunks.select("unit", "chunk", "sets")
    probes = sets.toDF("other_unit", "other", "probes")
    cross_pairs = (
        candidate_pairs.distinct().join(sets, "unit").join(probes, "other_unit")
    )
    self_pairs = chunks.filter("size(sets) > 1 AND NOT connected").select(sets.columns)
    num_partitions = get_shuffle_partitions(chunks.sparkSession)
    return union_by_name([cross_pairs, self_pairs]).repartition(
        num_partitions, "chunk", "other"
    )


def _find_edges(
    join: JaccardJoinConfig, cell: Record
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each of a cell's edges once, as indices into its concatenated sets and probes."""
    indexed, probes = (
        [
            TokenSet(member["n_shingles"], np.frombuffer(member["shared"], np.int64))
            for member in side
        ]
        for side in (cell["sets"], cell["probes"] or [])
    )
    results = join_sets(indexed, probes or indexed, join.similarity_percent)
    for probe, (matches, overlaps) in enumerate(results, len(indexed) if probes else 0):
        precedes_probe = matches < probe
        if precedes_probe.any():
            yield probe, matches[precedes_probe], overlaps[precedes_probe]


def _extract_column(cell: Record, name: str, dtype: type = np.int64) -> np.ndarray:
    return np.array(
        [member[name] for member in cell["sets"] + (cell["probes"] or [])], dtype
    )


def _find_local_components(
    join: JaccardJoinConfig, cell: Record
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's component root (lowest index) and number of linked rows within a cell."""
    copies = _extract_column(cell, "copies")
    roots = np.arange(len(copies))
    link_counts = np.zeros_like(copies)
    for probe, matches, _ in _find_edges(join, cell):
        link_counts[matches] += copies[probe]
        link_counts[probe] += copies[matches].sum()
        should_merge = np.zeros(len(roots), bool)
        should_merge[roots[np.append(matches, probe)]] = True
        roots[should_merge[roots]] = should_merge.argmax()
    return roots, link_counts


def _build_spanning_forest(join: JaccardJoinConfig, cell: Record) -> Iterator[Columns]:
    """Yield each linked set's link count in this cell and an edge to its component root."""
    doc_ids, (roots, link_counts) = _extract_column(
        cell, "doc_id"
    ), _find_local_components(join, cell)
    is_linked = link_counts > 0
    yield {
        "digest": _extract_column(cell, "digest", object)[is_linked],
        "a": doc_ids[is_linked],
        "b": doc_ids[roots[is_linked]],
        "n_links": link_counts[is_linked],
    }


def _connect_to_centre(join: JaccardJoinConfig, row: Record) -> Iterator[Columns]:
    """Yield an edge to the family's centre for each set in the chunk that is reachable from it."""
    cell = {"sets": [row["centre"], *row["sets"]], "probes": None}
    doc_ids = _extract_column(cell, "doc_id")
    is_reachable = _find_local_components(join, cell)[0] == 0
    digests = _extract_column(cell, "digest", object)
    centre_ids = np.full(is_reachable.sum(), doc_ids[0])
    yield {"digest": digests[is_reachable], "a": doc_ids[is_reachable], "b": centre_ids}


def _emit_pairs(join: JaccardJoinConfig, cell: Record) -> Iterator[Columns]:
    doc_ids = _extract_column(cell, "doc_id")
    sizes = _extract_column(cell, "n_shingles")
    for probe, matches, overlaps in _find_edges(join, cell):
        yield {
            "doc_id": np.minimum(doc_ids[matches], doc_ids[probe]),
            "other_id": np.maximum(doc_ids[matches], doc_ids[probe]),
            "similarity": overlaps / (sizes[matches] + sizes[probe] - overlaps),
        }
