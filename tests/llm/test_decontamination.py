"""Tests comparing the Wu-Manber contamination search with brute-force n-gram matching."""

import re

import numpy as np
import pytest

from shiftloom.llm.arrays import mix64
from shiftloom.llm.decontamination import (
    ContaminationRule,
    ShiftTable,
    find_contamination,
    remove_contaminated,
)
from tests.llm.support import (
    TextGenerator,
    lower,
    make_edge_case_rows,
    to_sorted_tuples,
    drop_null_ids,
)

ITEMS_SCHEMA = "item_id long, text string"


def _words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_search(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = _words(text)
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(words[i : i + 13], set()).add(item_id)
    for doc_id, text in rows:
        words = _words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for i in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[i : i + size]):
                    hit_positions.update(range(i, i + size))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_ids)
        ), len(hit_positions), is_contaminated


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2500])
def test_find_contamination_matches_brute_force(spark, documents, broadcast_bytes):
    generator = TextGenerator(6)
    texts = [generator.prose(size) for size in [*range(1, 16), 20, 30, 60]]
    texts += [texts[-1], f"{texts[-2]} and more", "echo " * 20, "", None, "?!"]
    items = [
        *enumerate(texts),
        (3, "another text of three"),
        (None, "of no item"),
        (5, texts[5]),
    ]
    leaked_texts = [text for _, text in items if text]
    doc_texts = [
        f"{generator.prose(n * 7)} {text.title()}, {generator.prose(n)}"
        for n, text in enumerate(leaked_texts)
    ]
    doc_texts += [
        " - ".join(leaked_texts),
        generator.edited(texts[17], 2),
        "echo " * 700,
    ]
    doc_texts += [" ".join(texts[12].split()[:6]), " ".join(texts[12].split()[6:])]
    same_id_and_length = [(500, texts[12]), (500, "clean " * 13)]
    rows = [*enumerate(doc_texts), *same_id_and_length, *make_edge_case_rows()]

    rule = ContaminationRule(broadcast_bytes=broadcast_bytes)
    result_df = find_contamination(
        documents(rows), spark.createDataFrame(items, ITEMS_SCHEMA), rule
    )
    expanded_rows = [
        (*row[:2], [pos for span in row.spans for pos in range(*span)], *row[3:])
        for row in result_df.collect()
    ]
    assert to_sorted_tuples(expanded_rows) == to_sorted_tuples(
        reference_search(drop_null_ids(rows), items)
    )


def test_removes_documents_at_five_percent_overlap_threshold(spark, documents):
    item_text = " ".join(f"w{n}" for n in range(13))
    docs_df = documents(
        [(1, item_text + " pad" * 247), (2, item_text + " pad" * 248), (3, None)]
    )
    clean_df = remove_contaminated(
        docs_df, spark.createDataFrame([(0, item_text)], ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(docs_df.filter("doc_id > 1"))


def test_handles_empty_inputs(spark, documents):
    empty_items_df, items_df = (
        spark.createDataFrame(rows, ITEMS_SCHEMA) for rows in ([], [(0, "word")])
    )
    assert find_contamination(documents([]), items_df).count() == 0
    result_df = find_contamination(documents([(1, "word")]), empty_items_df)
    assert result_df.first() == (1, 1, [], [], 0, False)


def test_shift_table_skips_most_positions(monkeypatch):
    table = ShiftTable(
        mix64(np.arange(1000)), np.arange(900), np.full(900, 13), np.arange(900)
    )
    probed_positions = []
    original_slots = table._slots
    monkeypatch.setattr(
        table,
        "_slots",
        lambda h, ends: probed_positions.extend(ends) or original_slots(h, ends),
    )
    table.stops(mix64(np.arange(5000, 105_000)))
    assert len(probed_positions) < 11_000
