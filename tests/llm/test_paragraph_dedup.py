"""Tests comparing passage deduplication with brute-force paragraph and sliding-window matching."""

import re
from itertools import combinations

import pytest

from shiftloom.llm.paragraph_dedup import PassageMatchConfig, dedup_passages
from tests.llm.support import (
    TextGenerator,
    make_edge_case_rows,
    to_sorted_tuples,
    shingle_set,
    meets_jaccard_threshold,
    reference_components,
    drop_null_ids,
    words_of,
)


def remaining_words(rows):
    paragraphs = []
    first_doc_by_window = {}
    removed_by_row = [set() for _ in rows]
    for row_idx, (doc_id, text) in sorted(enumerate(rows), key=lambda item: item[1][0]):
        words, start = words_of(text), 0
        for line in map(words_of, (text or "").split("\n")):
            if len(line) >= 25:
                paragraphs.append(
                    (
                        doc_id,
                        row_idx,
                        range(start, start + len(line)),
                        shingle_set(line),
                    )
                )
            start += len(line)
        for i in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[i : i + 50]), doc_id)
                < doc_id
            ):
                removed_by_row[row_idx].update(range(i, i + 50))
    paragraph_ids = range(len(paragraphs))
    edges = [
        p
        for p in combinations(paragraph_ids, 2)
        if meets_jaccard_threshold(*(paragraphs[n][3] for n in p))
    ]
    for paragraph_id, root_id in reference_components(paragraph_ids, edges).items():
        doc_id, row_idx, span, _ = paragraphs[paragraph_id]
        if paragraphs[root_id][0] < doc_id:
            removed_by_row[row_idx].update(span)
    return [
        (
            doc_id,
            [word for i, word in enumerate(words_of(text)) if i not in removed],
            len(removed),
        )
        for (doc_id, text), removed in zip(rows, removed_by_row)
    ]


def test_dedup_passages_matches_brute_force(documents):
    generator = TextGenerator(3)
    base_text = generator.prose(120)
    short_text = generator.prose(40)
    passage = generator.prose(51)
    texts = [
        f"{generator.prose(30)}\n{generator.edited(base_text, n % 5)}"
        for n in range(150)
    ]
    texts += [
        f"{short_text} {generator.prose(n % 3)}\n{generator.prose(30)}"
        for n in range(20)
    ]
    texts += [
        f"{generator.prose(70)} {passage} {generator.prose(70)}" for _ in range(5)
    ]
    texts += [
        passage.replace(" ", "\n"),
        f"É {passage.upper()} é",
        passage.partition(" ba")[0],
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (9500, make_edge_case_rows()[8][1]),
    ]

    actual = dedup_passages(documents(rows)).collect()
    expected = to_sorted_tuples(remaining_words(drop_null_ids(rows)))
    assert (
        to_sorted_tuples((r.doc_id, words_of(r.text), r.removed_words) for r in actual)
        == expected
    )
    for row in actual:
        text = dict(rows)[row.doc_id] or ""
        for start, end in reversed(row.removed_spans):
            assert re.fullmatch(r"(?s)\S.*\S", text[start:end])
            text = text[:start] + text[end:]
        assert text == row.text


def test_preserves_within_document_duplicates_and_short_lines(documents):
    passage = TextGenerator(4).prose(80)
    rows = [(1, f"{passage}\n{passage}\nThe end."), (2, "The end.")]
    assert (
        to_sorted_tuples(dedup_passages(documents(rows)).select("doc_id", "text"))
        == rows
    )


def test_handles_empty_input(documents):
    assert dedup_passages(documents([])).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_lsh_banding_meets_recall_target(percent):
    num_bands, rows_per_band = PassageMatchConfig(similarity_percent=percent).banding()
    assert num_bands * rows_per_band <= 64
    assert 1 - (1 - (percent / 100) ** rows_per_band) ** num_bands >= 0.999
