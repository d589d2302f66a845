"""Tests for trie-based URL classification, checked against a brute-force scan of the rules."""

import random

import pytest

from shiftloom.llm.queries import URL_RULES
from shiftloom.llm.url_filter import RuleTrie, classify_urls
from tests.llm.support import to_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, host string, best string"
RULES_SCHEMA = "host string, path string, verdict string"

# All URLs are synthetic.
CASES = [
    (
        "https://A.Example.ORG/es/Uno?x=/1#y",
        "a.example.org",
        "/es/Uno",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/123",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?to=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://Ü.com/de/a\nb://c", "Ü.com", "/de/a\nb://c", "com/de/", "block"),
    ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    (
        "http://com/de/" + "a/" * 50_000,
        "com",
        "/de/" + "a/" * 50_000,
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def _make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], PAGES_SCHEMA
    )


def test_classifies_known_urls(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages_df = _make_pages_df(spark, [(page_id, case[0]) for page_id, case in cases])
    result_df = classify_urls(pages_df, spark.createDataFrame(URL_RULES, RULES_SCHEMA))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (page_id, *case[1:]) for page_id, case in cases
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 500])
def test_applies_longest_matching_rule(spark, broadcast_bytes):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    def classify_brute_force(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_rule = max(
            matching_rules, key=lambda r: (len(r[0]), len(r[1]), r[2]), default=None
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(90)
    ]
    urls = list(enumerate(random_host_and_path() for _ in range(600)))
    pages_df = _make_pages_df(
        spark, [(page_id, f"http://{host}{path}") for page_id, (host, path) in urls]
    )
    rules_df = spark.createDataFrame(
        [*rules, (None, "/", "block"), ("a", "/", None)], RULES_SCHEMA
    )
    result_df = classify_urls(pages_df, rules_df, "block", broadcast_bytes)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (n, *url, *classify_brute_force(*url)) for n, url in urls
    )


def test_handles_empty_inputs_and_null_rule_path(spark):
    pages_df = _make_pages_df(spark, [(1, "http://a.b")])
    empty_pages_df = _make_pages_df(spark, [])
    rules_df, empty_rules_df = (
        spark.createDataFrame(rows, RULES_SCHEMA)
        for rows in ([("B", None, "block")], [])
    )
    assert classify_urls(empty_pages_df, rules_df).count() == 0
    assert classify_urls(pages_df, empty_rules_df).first()[3:] == (None, "allow")
    assert classify_urls(pages_df, rules_df).first()[3:] == ("b", "block")


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="maybe"):
        RuleTrie([("org", "/", "maybe")])
