"""Remove exact and near-duplicate lines using only built-in Spark functions.

Each line is normalised to its lower-cased alphanumeric tokens. Two lines match if their normalised
forms are equal or meet the edit similarity threshold. Only the first occurrence in each connected
component of matches is kept.

All matches between lines shorter than 40 characters are found. Other candidate pairs come from
:mod:`shiftloom.llm.line_sketches`, which can miss pairs that share few character n-grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftloom.llm.components import (
    find_bucket_components,
    connected_components,
    with_components,
)
from shiftloom.llm.line_sketches import MOST_BANDS, prints_agree, shared_buckets
from shiftloom.llm.tables import (
    Materializer,
    drop_null_doc_ids,
    scratch,
    get_shuffle_partitions,
    repartition_if_small,
    store,
    total,
)
from shiftloom.operators.combine import join_lookup

# Shorter lines have too few n-grams for a sketch: a few edits can change all of them.
_MIN_SKETCH_LENGTH = 40

# Each batch of lines to sketch requires a scan of the documents.
_BATCH_LENGTH = 50_000_000
_MAX_BATCHES = 4

_MIN_LENGTH_FOR_BOUNDS = 400
_PIECE_LENGTH = 120

# Unrelated texts differ by more than one edit per this many characters.
_LENGTH_PER_EDIT = 1.6

# Listing a-z explicitly avoids most Unicode category lookups. Possessive quantifiers avoid stack
# growth on long lines.
_WORD = r"[a-z\p{L}\p{M}\p{N}]++"
_SPACED_WORDS = f"{_WORD}(?: {_WORD})*+"
_POSITION_COLUMNS = ("doc_id", "text_hash", "line")


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for near-duplicate line matching."""

    similarity_percent: int = 80
    """Minimum ``1 - edit distance / longer length`` of the normalised lines, as a percentage."""
    bands: int = 64
    """Number of bands in which sketches can collide. Each shuffles one row per distinct line."""

    def __post_init__(self) -> None:
        if not (0 < self.similarity_percent <= 100 and 0 < self.bands <= MOST_BANDS):
            raise ValueError(
                f"similarity_percent must be 1 to 100, and bands 1 to {MOST_BANDS}"
            )

    def allowed_edits(self, max_length: Column) -> Column:
        """Return the maximum edit distance for a match, given the length of the longer line."""
        return F.floor(
            max_length.cast("long") * (100 - self.similarity_percent) / 100
        ).cast("int")

    def similar(self, left: Column, right: Column) -> Column:
        """Return whether two normalised lines meet the similarity threshold.

        Edit distance takes quadratic time, so cheaper bounds are checked first.
        """
        max_length = F.greatest(F.length(left), F.length(right))
        max_edits = self.allowed_edits(max_length)
        return (
            F.when(F.abs(F.length(left) - F.length(right)) > max_edits, False)
            .when(_prefix_exceeds_edit_distance(left, right, max_edits), False)
            .when(
                _prefix_exceeds_edit_distance(
                    F.reverse(left), F.reverse(right), max_edits
                ),
                False,
            )
            .when(
                (max_length >= _MIN_LENGTH_FOR_BOUNDS)
                & (_edit_distance_upper_bound(left, right) <= max_edits),
                True,
            )
            .otherwise(_is_within_edit_distance(left, right, max_edits))
        )


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines and return each document's ``doc_id``, remaining ``text``, ``n_lines``,
    ``n_removed`` and ``removed_lines`` (zero-based line numbers).

    Text is split on line feeds. The first occurrence, ordered by ``doc_id`` then line number, is
    kept. Lines without a letter or digit are always kept. Null text stays null and has no lines.
    Rows with the same id and text are treated as one document and all get the same result.
    """
    docs = drop_null_doc_ids(docs).select("doc_id", "text")
    joined, removed_lines = _with_removals(docs, config)
    return joined.select(
        docs["doc_id"],
        _remove_lines(docs["text"], removed_lines).alias("text"),
        F.coalesce(F.array_size(_split_lines(docs["text"])), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size(removed_lines), F.lit(0))
        .cast("long")
        .alias("n_removed"),
        F.coalesce(removed_lines, F.array()).alias("removed_lines"),
    )


def remove_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines` and drop documents that become blank."""
    docs = drop_null_doc_ids(docs)
    joined, removed_lines = _with_removals(docs, config)
    deduped = joined.select(
        F.struct(docs["*"]).alias("row"),
        removed_lines.isNull().alias("untouched"),
        _remove_lines(docs["text"], removed_lines).alias("rest"),
    )
    filtered = deduped.filter(F.col("untouched") | F.col("rest").rlike(r"\S"))
    return filtered.select(
        F.col("row").withField("text", F.col("rest")).alias("row")
    ).select("row.*")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line with its position and raw ``text``."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return texts.select(
        "doc_id", "text_hash", F.posexplode(_split_lines("text")).alias("line", "text")
    )


def _explode_normalised_lines(docs: DataFrame) -> DataFrame:
    """Return position, normalised ``text``, ``length`` and hash (``node``) per line with words."""
    lines = _explode_lines(docs)
    normalised = lines.filter(F.col("text").rlike(_WORD)).withColumn(
        "text", _normalise_line(F.col("text"))
    )
    return normalised.withColumns(
        {"node": F.xxhash64("text"), "length": F.length("text").cast("long")}
    )


def _with_removals(
    docs: DataFrame, config: LineMatchConfig
) -> tuple[DataFrame, Column]:
    """Return ``docs`` joined to the line numbers to remove, and that column (null if none)."""
    with scratch() as keep:
        normalised = _explode_normalised_lines(repartition_if_small(docs))
        percent = config.similarity_percent
        length = F.col("length")
        lines = keep(
            normalised.withColumn(
                "text", F.when(length < _MIN_SKETCH_LENGTH, F.col("text"))
            )
        )
        distinct_lines = keep(lines.groupBy("node").agg(*_build_line_aggregates()))
        short_lines = keep(
            lines.filter("text IS NOT NULL").select("node", "text").distinct()
        )
        edges = keep(_find_pass_join_edges(short_lines, config))
        lines_to_sketch = distinct_lines.filter(
            length * 100 >= _MIN_SKETCH_LENGTH * percent
        )
        buckets = shared_buckets(
            _iter_line_batches(lines_to_sketch, docs), percent, config.bands, keep
        )
        candidates = keep(_with_texts(keep(distinct_lines.join(buckets, "node")), docs))
        edges = edges.union(_cluster_candidates(candidates, config, keep))
        removals = store(
            _find_duplicate_line_numbers(
                lines, distinct_lines, connected_components(edges, keep)
            )
        )
    join_condition = [
        docs["doc_id"] == removals["doc_id"],
        F.xxhash64(docs["text"]) == removals["text_hash"],
    ]
    return (
        docs.join(removals.hint("shuffle_hash"), join_condition, "left"),
        removals["lines"],
    )


def _build_line_aggregates() -> list[Column]:
    first_occurrence = F.min(F.struct(*_POSITION_COLUMNS)).alias("first")
    return [
        first_occurrence,
        F.count("*").alias("copies"),
        F.max("length").alias("length"),
    ]


def _iter_line_batches(
    distinct_lines: DataFrame, docs: DataFrame
) -> Iterator[DataFrame]:
    """Yield batches of ``node`` and ``text``, read from each distinct line's first ``occurrence``.

    Each batch shuffles the lines of only a subset of documents, so the full corpus is never on
    disk at the same time as its sketches.
    """
    num_batches = min(
        total(distinct_lines, "length") // _BATCH_LENGTH + 1, _MAX_BATCHES
    )
    occurrence = F.xxhash64(*_POSITION_COLUMNS).alias("occurrence")
    for batch_id in range(num_batches):
        in_batch = (
            F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(num_batches)) == batch_id
        )
        first_occurrences = (
            distinct_lines.select("node", "first.*")
            .filter(in_batch)
            .select(occurrence, "node")
        )
        lines = _explode_lines(docs).filter(in_batch).select(occurrence, "text")
        batch = lines.join(first_occurrences.hint("shuffle_hash"), "occurrence")
        yield batch.withColumn("text", _normalise_line(F.col("text")))


def _find_pass_join_edges(short_lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return all matches in ``short_lines`` as edges (``a``, ``b``), using Pass-Join (Li et al.).

    A line that allows k edits is split into k + 1 segments. Any match of equal or shorter length
    contains some segment i (zero-based) unchanged, with at most i edits before it and k - i after.
    """

    def explode_segments(longer_length: Column) -> DataFrame:
        return (
            short_lines.withColumn("length", F.length("text"))
            .withColumn("longer", longer_length)
            .withColumn("k", config.allowed_edits(F.col("longer")))
            .filter("longer - length <= k")
            .withColumn("i", F.expr("explode(sequence(0, k))"))
            .withColumn("start", F.expr("int(i * longer div (k + 1))"))
            .withColumn("size", F.expr("int((i + 1) * longer div (k + 1)) - start"))
        )

    def build_join_key(start: str) -> Column:
        return F.expr(f"xxhash64(longer, i, substring(text, {start} + 1, size)) AS key")

    segments = explode_segments(F.col("length")).select(
        build_join_key("start"), "node", "text", "length", "k"
    )
    probes = explode_segments(
        F.explode(F.sequence("length", F.lit(_MIN_SKETCH_LENGTH - 1)))
    )
    probes = probes.withColumn("shift", F.expr("explode(sequence(-i, i))"))
    probes = probes.filter("abs(length - longer - shift) <= k - i")
    probes = probes.select(build_join_key("start + shift"), "node", "text", "length")
    # Small inputs produce many comparisons here, so partitions must not be coalesced by size.
    num_partitions = get_shuffle_partitions(short_lines.sparkSession)
    segments, probes = (
        df.repartition(num_partitions, "key") for df in (segments, probes)
    )
    is_ordered_pair = F.expr("y.length < x.length OR y.node < x.node")
    is_match = F.when(
        is_ordered_pair,
        _is_within_edit_distance(F.col("x.text"), F.col("y.text"), F.col("k")),
    )
    pairs = (
        segments.alias("x")
        .hint("shuffle_hash")
        .join(probes.alias("y"), "key")
        .filter(is_match)
    )
    return pairs.select("x.node", "y.node").toDF("a", "b").distinct()


def _with_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Build nodes for :func:`find_bucket_components` from each candidate's first occurrence."""
    candidates_by_doc = candidates.groupBy("first.doc_id", "first.text_hash").agg(
        F.collect_list(F.struct("first.line", "node", "buckets", "prints")).alias(
            "wanted"
        )
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    joined = texts.join(candidates_by_doc.hint("shuffle_hash"), ["doc_id", "text_hash"])
    joined = joined.select(_split_lines("text").alias("lines"), "wanted")
    joined = joined.select("lines", F.inline("wanted"))
    text = _normalise_line(F.get("lines", F.col("line"))).alias("text")
    content = F.struct(text, "prints").alias("content")
    return joined.select("node", content, "buckets").dropDuplicates(["node"])


def _cluster_candidates(
    candidates: DataFrame, config: LineMatchConfig, keep: Materializer
) -> DataFrame:
    """Cluster candidate lines by edit similarity, prefiltering pairs by fingerprint.

    Common n-grams put a fraction of all lines in one bucket, where few pairs pass the prefilter.
    """
    return find_bucket_components(
        candidates,
        lambda left, right: config.similar(left["text"], right["text"]),
        keep,
        lambda left, right: prints_agree(left["prints"], right["prints"]),
    )


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    return F.call_function("levenshtein", left, right, max_edits) >= 0


def _prefix_exceeds_edit_distance(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Return true only if the edit distance of the lines' prefixes already exceeds ``max_edits``.

    Trimming equal-length suffixes never increases the distance, so lines that only share a passage
    can be rejected without aligning it. The check is skipped for lines with similar beginnings.
    """
    suffix_length = F.greatest(F.length(left), F.length(right)) - (
        max_edits * _LENGTH_PER_EDIT
    ).cast("int")
    prefixes = (F.left(line, F.length(line) - suffix_length) for line in (left, right))
    right_head = right.substr(1, 48)
    has_similar_start = right_head.contains(left.substr(1, 8)) | right_head.contains(
        left.substr(25, 8)
    )
    return (
        (suffix_length > 0)
        & ~has_similar_start
        & (F.levenshtein(*prefixes) > max_edits)
    )


def _edit_distance_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on the edit distance that is close to exact for near-duplicates.

    Each word is hashed with the next two to form a shingle. Both lines are split into segments at
    their shared shingles, long segments are split into chunks, and the distances between
    corresponding chunks are summed.
    """

    def hash_shingles(words: Column) -> Column:
        return F.transform(
            words, lambda w, i: F.hash(w, F.get(words, i + 1), F.get(words, i + 2))
        )

    def split_segments(
        line: Column, shingles: Column, other_shingles: Column
    ) -> Column:
        def split_at_shared(unshared_shingles: Column) -> Column:
            def append_delimiter(word: Column, shingle: Column) -> Column:
                return F.concat(
                    word,
                    F.when(F.array_contains(unshared_shingles, shingle), " ").otherwise(
                        "\n"
                    ),
                )

            words = F.zip_with(F.split(line, " "), shingles, append_delimiter)
            return F.split(F.btrim(F.array_join(words, ""), F.lit(" \n")), "\n")

        return _let(F.array_except(shingles, other_shingles), split_at_shared)

    def sum_distances(
        left_parts: Column,
        right_parts: Column,
        distance_fn: Callable[[Column, Column], Column],
    ) -> Column:
        def pair_distance(a: Column, b: Column) -> Column:
            unpaired_cost = F.length(F.coalesce(a, b)) + 1
            return F.when(a == b, 0).otherwise(
                F.coalesce(distance_fn(a, b), unpaired_cost)
            )

        return F.aggregate(
            F.zip_with(left_parts, right_parts, pair_distance),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    def sum_chunk_distances(a: Column, b: Column) -> Column:
        chunk_pattern = F.lit(f".{{1,{_PIECE_LENGTH}}}")
        return sum_distances(
            *(F.regexp_extract_all(segment, chunk_pattern, 0) for segment in (a, b)),
            F.levenshtein,
        )

    def sum_segment_distances(shingle_arrays: Column) -> Column:
        left_shingles = shingle_arrays[0]
        right_shingles = shingle_arrays[1]
        return sum_distances(
            split_segments(left, left_shingles, right_shingles),
            split_segments(right, right_shingles, left_shingles),
            sum_chunk_distances,
        )

    return _let(
        F.transform(F.array(F.split(left, " "), F.split(right, " ")), hash_shingles),
        sum_segment_distances,
    )


def _find_duplicate_line_numbers(
    lines: DataFrame, distinct_lines: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the sorted duplicate line numbers for each document that has any.

    Every occurrence except the first in its connected component is a duplicate.
    """
    labelled = with_components(distinct_lines, components)
    component_stats = labelled.groupBy("component").agg(
        F.min("first").alias("kept"), F.sum("copies").alias("occurrences")
    )
    canonical_positions = join_lookup(
        labelled, component_stats.filter("occurrences > 1"), ["component"], "inner"
    )
    duplicates = lines.join(canonical_positions.select("node", "kept"), "node")
    duplicates = duplicates.filter(F.struct(*_POSITION_COLUMNS) != F.col("kept"))
    line_numbers = F.sort_array(F.collect_list("line")).alias("lines")
    return duplicates.groupBy("doc_id", "text_hash").agg(line_numbers)


def _split_lines(text: Column | str) -> Column:
    return F.split(text, "\n")


def _normalise_line(line: Column) -> Column:
    """Lower-case a line and join its words with single spaces.

    Words already separated by single spaces are extracted in one regex match, not individually.
    """
    return F.array_join(
        F.regexp_extract_all(F.lower(line), F.lit(_SPACED_WORDS), 0), " "
    )


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(
            F.transform(remaining_indices, lambda idx: F.get(lines, idx)), "\n"
        )

    return F.when(removed_lines.isNull(), text).otherwise(
        _let(_split_lines(text), join_remaining)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]
