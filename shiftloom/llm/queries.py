"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftloom.llm.decontamination import find_contamination
from shiftloom.llm.importance import draw_sample
from shiftloom.llm.jaccard_join import find_near_duplicate_groups
from shiftloom.llm.language_model import score_texts, train_ngram_model
from shiftloom.llm.licenses import scan_licenses, train_license_classifier
from shiftloom.llm.line_dedup import dedup_lines
from shiftloom.llm.nearest import find_nearest_neighbours
from shiftloom.llm.packing import pack_sequences
from shiftloom.llm.paragraph_dedup import dedup_passages
from shiftloom.llm.token_ids import TOKEN_DTYPE
from shiftloom.llm.url_filter import ALLOW, BLOCK, classify_urls

TOKENIZER_FILE = "byte_bpe_50k.json"

# Host, path and verdict of each URL rule.
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on an 80% split of the documents."""
    docs = read_table(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, train_ngram_model(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and long passages that already appear in earlier documents."""
    return dedup_passages(read_table(spark, data_dir))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance weights and sampling decisions, targeting documents labelled high quality."""
    labels = read_table(spark, data_dir, "labels")
    return draw_sample(read_table(spark, data_dir), labels).decisions()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines."""
    return dedup_lines(read_table(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using :data:`URL_RULES`; unmatched URLs are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def shingle_jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    docs = read_table(spark, data_dir)
    return scan_licenses(docs, train_license_classifier(docs))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return list_packed_pieces(read_table(spark, data_dir))


def list_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return one row per piece with a checksum of its packed token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    sequences = pack_sequences(docs, tokenizer_path)
    token_ids = F.expr(
        f"substring(tokens, {TOKEN_DTYPE.itemsize} * offset + 1, {TOKEN_DTYPE.itemsize} * length)"
    )
    return sequences.select("sequence_id", "tokens", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
