"""Synthetic test data and reference implementations of steps shared by several operators."""

import random
import re
import string

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "text_hash",
    "lines",
    "line",
    "node",
    "row",
    "rest",
    "log_weight",
    "block",
    "count",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class TextGenerator:
    """Generates seeded random text from a synthetic vocabulary."""

    def __init__(self, seed=0, vocabulary=3000):
        self.chance = random.Random(seed)
        syllables = [c + v for c in "bdfgklmnprstvz" for v in "aeiouéü"]
        self._words = [
            "".join(self.chance.choices(syllables, k=self.chance.randint(1, 5)))
            for _ in range(vocabulary)
        ]
        self._weights = [1 / (rank + 3) for rank in range(vocabulary)]

    def words(self, num_words):
        return self.chance.choices(self._words, self._weights, k=num_words)

    def prose(self, num_words):
        return " ".join(self.words(num_words))

    def edited(self, text, num_edits):
        """Return the text with random word substitutions, insertions and deletions."""
        words = text.split(" ")
        for _ in range(num_edits):
            pos, (num_deleted, num_inserted) = (
                self.chance.randrange(len(words)),
                self._kind_of_edit(),
            )
            words[pos : pos + num_deleted] = self.words(num_inserted)
        return " ".join(words)

    def _kind_of_edit(self):
        return self.chance.choice([(1, 1), (0, 1), (1, 0)])


def make_edge_case_rows(first_id=9000):
    """Return synthetic text edge cases, including a duplicate row and a row with a null ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "ONE",
        "Ünï ünï \u00a0 日本語 \U0001f642 nul\x00byte",
        "x" * 70_000,
        "x" * 69_999 + "y",
        TextGenerator(99).prose(30_000),
        "twice the same row",
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (None, "a row without an id"),
        (-(2**63), "the smallest id"),
    ]


def drop_null_ids(rows):
    return [row for row in rows if row[0] is not None]


def lower(text):
    return (text or "").translate(_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def shingle_set(words, width=5):
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, threshold_percent=80):
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def to_sorted_tuples(rows):
    """Convert a DataFrame or an iterable of rows to tuples in a deterministic order."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=repr)
