"""Tests for the license classifier, including notices held out from training."""

from itertools import product

import pytest

from shiftloom.llm import queries
from shiftloom.llm.license_templates import TEMPLATES
from shiftloom.llm.licenses import (
    scan_licenses,
    score_template_match,
    train_license_classifier,
)
from tests.llm.support import TextGenerator, make_edge_case_rows, drop_null_ids

# These notices and the names in them are fictional test data.
HELD_OUT = {
    "Copyright 2021 Jo Doe. This tool is distributed under the MIT licence, see below.": "mit",
    '# Licensed under the Apache License, Version 2.0 (the "License"); you may not use': "apache",
    "The fonts are available under the GNU General Public License, version 2 or later": "gpl",
    "Parts are published under the GNU Lesser General Public License version 3": "lgpl",
    "The server code is licensed under the GNU Affero General Public License.": "agpl",
    "Photo by Jo Doe, licensed under CC BY 4.0": "cc-by",
    "Text is available under CC BY-SA 4.0; further terms may apply.": "cc-by-sa",
    "Our slides are released under CC BY-NC 4.0": "cc-by-nc",
    "(c) 1999 Acme Widgets Ltd. ALL RIGHTS RESERVED": "proprietary",
    "This gadget is licensed under the Frobnitz Community License, Version 7.": "unknown",
    "Released under the Acme Source License.": "unknown",
    "My cousin teaches at MIT and runs an Apache server.": "none",
    "The rights of the general public were never discussed.": "none",
    "A fishing license costs ten euros.": "none",
}
DECLARED_IN_SAMPLE = {
    "MIT License": "mit",
    "Apache License": "apache",
    "GNU General Public License": "gpl",
    "CC BY-NC": "cc-by-nc",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def classifier(documents):
    generator = TextGenerator(9)
    return train_license_classifier(
        documents([(n, generator.prose(5 + n)) for n in range(200)])
    )


def test_classifies_held_out_and_template_notices(documents, classifier):
    cases = HELD_OUT | {
        text: family for family, texts in TEMPLATES.items() for text in texts
    }
    results = (
        scan_licenses(documents(enumerate(cases)), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(cases, (row.license for row in results))) == cases


def test_scans_every_paragraph_without_truncation(documents, classifier):
    filler = TextGenerator(10).prose(20_000)
    text = f"All rights reserved.\n\n{filler}\n{filler} Released under the MIT License."
    result = scan_licenses(documents([(1, text)]), classifier).first()
    assert result.licenses == ["proprietary", "mit"]
    assert [finding.paragraph for finding in result.findings] == [0, 3]


def test_detects_multiple_licenses_on_one_line(documents, classifier):
    # These notices are fictional test data.
    filler = TextGenerator(11).prose(500)
    cases = {
        "Licensed under the MIT License or the Apache License, Version 2.0.": [
            "mit",
            "apache",
        ],
        "Licensed under the Apache License, Version 2.0 or the MIT License.": [
            "apache",
            "mit",
        ],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache", "mit"],
        "SPDX-License-Identifier: Apache-2.0 (written at MIT)": ["apache"],
        "Released under the MIT License. Released under the Acme Source License.": [
            "mit"
        ],
        f"All rights reserved. {filler} Released under the GNU GPL. {filler} Licensed under CC BY"
        " 4.0.": ["proprietary", "gpl", "cc-by"],
    }
    results = (
        scan_licenses(documents(enumerate(cases)), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(cases, (row.licenses for row in results))) == cases


def test_notice_pairs_match_exactly_their_declared_families(documents, classifier):
    notices = {text: family for family, texts in TEMPLATES.items() for text in texts}
    cases = {
        text: [family]
        for text, family in (notices | HELD_OUT).items()
        if family in TEMPLATES
    }
    for pair in product(notices, repeat=2):
        cases[" ".join(pair)] = list(dict.fromkeys(map(notices.get, pair)))
    results = (
        scan_licenses(documents(enumerate(cases)), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(cases, (row.licenses for row in results))) == cases


def test_detects_no_licenses_in_edge_case_rows(documents, classifier):
    results = scan_licenses(documents(make_edge_case_rows()), classifier).collect()
    assert sorted(results) == sorted(
        (doc_id, "none", [], []) for doc_id, _ in drop_null_ids(make_edge_case_rows())
    )


def test_handles_empty_input(documents):
    assert (
        scan_licenses(documents([]), train_license_classifier(documents([]))).count()
        == 0
    )


def test_template_match_depends_on_word_order():
    assert score_template_match("All rights reserved.", "so: all RIGHTS reserved!") == 1
    assert score_template_match("All rights reserved.", "reserved rights for all") == 0


def test_detects_declared_licenses_in_sample_data(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir)
    for row in (
        queries.license_scan(spark, sample_dir).join(docs_df, "doc_id").collect()
    ):
        expected = {
            family
            for phrase, family in DECLARED_IN_SAMPLE.items()
            if phrase in row.text
        }
        assert set(row.licenses) == expected
        assert (row.license == "none") == (not expected)
