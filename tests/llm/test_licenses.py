import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)
from wakeline.llm.licenses import fit_licenses, scan_licenses
from wakeline.llm.queries import license_notices
from wakeline.sources.tables import read_table

# Synthetic license notices and hard negatives, with wording not seen during training.
UNSEEN_NOTICES = {
    "You can use this library under the conditions of the MIT licence.": ["MIT"],
    "// Copyright 2031 Example. All rights reserved. Provided under the\n// Apache License, Version 2.0": [
        "Apache"
    ],
    "Our code is covered by the GNU General Public License v2.": ["GPL"],
    "The bindings are offered under the GNU Lesser General Public License.": ["LGPL"],
    "The server is published under the GNU Affero General Public License, version 3.": [
        "AGPL"
    ],
    "# SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "Photo by A. Nobody, shared under CC BY 4.0": ["CC-BY"],
    "Photo by A. Nobody, shared under CC BY-SA 4.0": ["CC-BY-SA"],
    "THESE SLIDES ARE UNDER A CREATIVE COMMONS ATTRIBUTION-NONCOMMERCIAL 4.0 LICENSE": [
        "CC-BY-NC"
    ],
    "© 2031 Example Press, all rights reserved": ["proprietary"],
    "Released under the MIT License.\nThe icons: all rights reserved.": [
        "MIT",
        "proprietary",
    ],
    "This tool is licensed under the Frobnitz Community License.": ["unknown"],
    "The general public saw an Apache helicopter near MIT.": [],
    "Wir fahren mit dem Rad.": [],
    "Her driving license was under the seat.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licenses(documents(spark, []))


def run_license_scan(spark, model, texts, **options):
    return (
        scan_licenses(documents(spark, enumerate(texts)), model, **options)
        .orderBy("doc_id")
        .collect()
    )


def test_classifies_unseen_notices(spark, model):
    assert {
        row.text: row.licenses for row in run_license_scan(spark, model, UNSEEN_NOTICES)
    } == UNSEEN_NOTICES


def test_locates_notice_in_long_paragraph_of_long_document(spark, model):
    paragraphs = [generate_text(seed) for seed in range(500)]
    paragraphs[497] = (
        f"{generate_text(1, 2000)} Licensed under the Mozilla Public License. {generate_text(2, 2000)}"
    )
    ((notice,),) = (
        row.notices for row in run_license_scan(spark, model, ["\n".join(paragraphs)])
    )
    assert (notice.paragraph, notice.license, notice.similarity) == (
        497,
        "MPL",
        1.0,
    ) and notice.probability > 0.8


def test_prediction_without_template_match_is_unknown(spark, model):
    text = "Redistribution and use in source and binary forms is forbidden."
    ((notice,),) = (row.notices for row in run_license_scan(spark, model, [text]))
    assert (notice.predicted, notice.license) == ("BSD", "unknown")
    assert run_license_scan(spark, model, [text], min_similarity=0.3)[0].licenses == [
        "BSD"
    ]


def test_calibration_marks_low_confidence_notices_unknown(spark, model):
    assert run_license_scan(
        spark, model.calibrated(1.0, 30.0), ["Licensed under the MIT License."]
    )[0].licenses == ["unknown"]


def test_handles_edge_case_rows(spark, model):
    result = scan_licenses(
        with_conflicting_columns(documents(spark, edge_case_rows())), model
    )
    assert [tuple(row) for row in result.select("licenses", "notices").collect()] == [
        ([], [])
    ] * len(edge_case_rows())
    assert preserves_conflicting_columns(result)
    assert scan_licenses(documents(spark, []), model).isEmpty()


def test_query_finds_exactly_the_declared_licenses_without_python_workers_or_shuffle(
    spark, data_root
):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    markers["proprietary"] = "All rights reserved"
    sf_dir = f"{data_root}/sf0.01"
    docs = read_table(spark, sf_dir, "documents").collect()
    result = license_notices(spark, sf_dir)
    assert not uses_python_workers(result) and "Exchange" not in get_physical_plan(
        result
    )
    expected = {
        row.doc_id: [family for family, marker in markers.items() if marker in row.text]
        for row in docs
    }
    assert {row.doc_id: row.licenses for row in result.collect()} == expected and any(
        expected.values()
    )
