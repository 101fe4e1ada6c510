"""Test license detection on synthetic notices worded differently from the training data."""

import pytest

from skygauge.llm.licenses import LicenseScanner
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    generate_text,
    make_text_array,
)

CASES = {
    "This project is released under the MIT license; see the file COPYING.": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0 (the License)": "Apache",
    "You can redistribute it and/or modify it under the terms of the GNU Lesser\nGeneral Public"
    " License as published by the Free Software Foundation.": "LGPL",
    "The code is distributed under the terms of the GNU General Public License v3": "GPL",
    "Photo licensed under CC BY-SA 4.0 by its author.": "CC-BY-SA",
    "LICENSED UNDER CC BY 4.0": "CC-BY",
    f"{generate_text(0, 300)} Licensed under CC BY-NC 4.0. {generate_text(1, 300)}": "CC-BY-NC",
    "Copyright 2020 Example Ltd. All Rights Reserved": "proprietary",
    "Her brother went to MIT and got a license to fly.": "unknown",
    "The Apache lived under the open sky.": "unknown",
    "We reserved all the tables.": "unknown",
    generate_text(2, 100): "unknown",
}


@pytest.fixture(scope="module")
def scanner(spark):
    # Notices in the training corpus must not be learned as examples of "unknown".
    texts = [
        f"{generate_text(n, 30)}.\n{n}: Released under the MIT License."
        for n in range(100)
    ]
    return LicenseScanner.fit(make_documents(spark, texts))


def test_classifies_license_families_and_labels_non_notices_unknown(spark, scanner):
    actual = collect_sorted_rows(
        scanner.scan(make_documents(spark, CASES)), "doc_id", "license"
    )
    assert actual == list(enumerate(CASES.values()))


def test_classifies_every_paragraph_of_long_document(spark, scanner):
    text = f"Released under the MIT License.\n{LONG_TEXT}\n\nAll rights reserved."
    (row,) = scanner.scan(make_documents(spark, [text])).collect()
    actual = [
        (notice.paragraph, notice.family, notice.similarity) for notice in row.notices
    ]
    assert actual == [(0, "MIT", 1), (2, "proprietary", 1)]


def test_predicted_family_requires_template_match(spark, scanner):
    text = "Affero GNU AGPL licensed AGPLv3"
    notice_probs, plain_probs = scanner.probabilities(
        make_text_array([text, generate_text(5, 40)])
    )
    assert notice_probs[scanner.classes.index("AGPL")] > 0.5 and plain_probs[0] > 0.95
    assert collect_sorted_rows(
        scanner.scan(make_documents(spark, [text])), "license"
    ) == [("unknown",)]


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    empty_docs = make_documents(spark, [])
    actual = collect_sorted_rows(
        LicenseScanner.fit(docs).scan(docs), "license", "probability", "notices"
    )
    assert actual == [("unknown", None, [])] * docs.count()
    scanner = LicenseScanner.fit(
        empty_docs, {"house": ["Share this with your neighbours only."]}
    )
    assert scanner.scan(empty_docs).collect() == []
    custom_docs = make_documents(spark, ["Please share this with your neighbours only"])
    assert collect_sorted_rows(scanner.scan(custom_docs), "license") == [("house",)]
