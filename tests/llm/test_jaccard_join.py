"""Tests comparing the Jaccard similarity join with a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shiftloom.llm import set_index
from shiftloom.llm.jaccard_join import (
    JaccardJoinConfig,
    find_near_duplicate_groups,
    find_similar_pairs,
    remove_near_duplicates,
)
from shiftloom.llm.set_index import TokenSet, join_sets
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


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(8)
    base_text = generator.prose(130)
    passage = generator.prose(60)
    edit_chain = [generator.prose(100)]
    for _ in range(15):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts = [generator.edited(base_text, n % 6) for n in range(150)] + edit_chain
    texts += [f"{passage} {generator.prose(n)}" for n in range(30)]
    texts += [generator.prose(n) for n in range(40)]
    # Sharing 4 of 5 shingles meets the default similarity threshold; 3 of 4 does not.
    texts += [
        "a b c d e f g h i",
        "A b c d e f g h",
        "j k l m n o p q",
        "j k l m n o p",
        "a b c d",
    ]
    generator.chance.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (9500, generator.edited(make_edge_case_rows()[8][1], 300)),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(chunk_shingles=900),
        JaccardJoinConfig(2, 45, 2000),
    ],
    ids=str,
)
def test_groups_and_link_counts_match_brute_force(documents, rows, join):
    sets = [
        (doc_id, shingle_set(words_of(text), join.shingle_words))
        for doc_id, text in drop_null_ids(rows)
    ]
    links = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a][1], sets[b][1], join.similarity_percent)
    ]
    link_counts = Counter(i for link in links for i in link)
    groups = reference_components(
        dict(sets), [(sets[a][0], sets[b][0]) for a, b in links]
    )
    expected = [
        (doc_id, len(shingles), groups[doc_id], link_counts[i])
        for i, (doc_id, shingles) in enumerate(sets)
    ]
    docs_df = documents(rows)
    assert to_sorted_tuples(
        find_near_duplicate_groups(docs_df, join)
    ) == to_sorted_tuples(row[:3] for row in expected)
    assert to_sorted_tuples(
        find_near_duplicate_groups(docs_df, join, count_links=True)
    ) == to_sorted_tuples(expected)


def test_exact_duplicates_pair_only_with_their_representative(documents):
    texts = ["a b c d e f g h i", "a b c d e f g h", "A b c d e f g h", "x", ""]
    docs_df = documents(enumerate(texts))
    assert to_sorted_tuples(find_similar_pairs(docs_df)) == [(0, 1, 0.8), (1, 2, 1.0)]
    assert to_sorted_tuples(remove_near_duplicates(docs_df)) == to_sorted_tuples(
        docs_df.filter("doc_id IN (0, 3, 4)")
    )


def test_handles_empty_input(documents):
    assert find_near_duplicate_groups(documents([])).count() == 0


@pytest.mark.parametrize("percent", [1, 30, 60, 80, 100])
def test_pruning_and_result_reuse_preserve_all_matches(percent, monkeypatch):
    rng = random.Random(percent)
    sets = [set(range(20))]
    for _ in range(300):
        sets.append(
            sets[-1] ^ set(rng.sample(range(45), rng.choice([0, 1, 1, 2, 9]))) | {50}
        )
    unshared_counts = [rng.choice([0, 0, 1, 4]) for _ in sets]
    token_sets = [
        TokenSet(len(shared) + n, np.array(sorted(shared)))
        for shared, n in zip(sets, unshared_counts)
    ]
    anchor_calls, anchor_cls = [], set_index.Anchor
    monkeypatch.setattr(
        set_index, "Anchor", lambda *args: anchor_calls.append(1) or anchor_cls(*args)
    )

    for probe, (matches, overlaps) in enumerate(
        join_sets(token_sets, token_sets, percent)
    ):
        intersection_sizes = [len(sets[probe] & other) for other in sets]
        union_sizes = [
            token_sets[probe].size + other.size - n
            for other, n in zip(token_sets, intersection_sizes)
        ]
        expected = [
            (i, n)
            for i, n in enumerate(intersection_sizes)
            if 100 * n >= percent * union_sizes[i]
        ]
        assert list(zip(matches, overlaps)) == expected
    assert percent < 30 or len(anchor_calls) < len(sets) / 2
