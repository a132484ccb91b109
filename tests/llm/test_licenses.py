"""Test license detection on the sample corpus and on synthetic notices not seen during training."""

import pytest

from tests.llm.support import (
    create_documents_df,
    create_edge_case_documents_df,
    get_executed_plan,
)
from tests.support import collect_by_key, values
from txnrisk.llm import queries
from txnrisk.llm.licenses import document_licenses, scan_paragraphs, train_license_model

UNSEEN_LICENSE_CASES = {
    "# This library is released under the MIT license, see the file COPYING.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "MIT",
    " * Licensed under the Apache License, Version 2.0 (the 'License');": "Apache",
    "it under the terms of the GNU Lesser General Public License as published by": "LGPL",
    "Our code is distributed under the terms of the GNU General Public License v2.": "GPL",
    "Photos are licensed under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Figures licensed under CC BY 4.0": "CC-BY",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "© 2031 Example Press. ALL RIGHTS RESERVED": "proprietary",
    "She studied at MIT and got her driving license there.": "unknown",
    "The Apache lived under the terms of a treaty.": "unknown",
    "We reserved a table for all of us.": "unknown",
    "Licensed under the Frobnicate Trial License.": "unknown",
    "Er kam mit der neuen Version 2.": "unknown",
}
SAMPLE_LICENSE_CASES = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "GNU General Public License": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(create_documents_df(spark, []))


def test_query_detects_exactly_the_declared_licenses(spark, larger_sample_dir):
    docs = queries.read_table(spark, larger_sample_dir, "documents").collect()
    expected = {
        row.doc_id: sorted(
            family for name, family in SAMPLE_LICENSE_CASES.items() if name in row.text
        )
        for row in docs
    }
    assert (
        values(
            collect_by_key(queries.license_scan(spark, larger_sample_dir), "doc_id"),
            "families",
        )
        == expected
    )
    assert any(expected.values())


def test_classifies_unseen_notices_without_false_positives(spark, model):
    docs = create_documents_df(spark, list(UNSEEN_LICENSE_CASES))
    result_df = document_licenses(docs, scan_paragraphs(docs, model)).orderBy("doc_id")
    assert (
        dict(zip(UNSEEN_LICENSE_CASES, (row.license for row in result_df.collect())))
        == UNSEEN_LICENSE_CASES
    )


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    docs = create_documents_df(
        spark,
        [
            "Some prose.\n\nAll rights reserved.\nI never liked how the GNU GPL reads to a lawyer."
        ],
    )
    findings_df = scan_paragraphs(docs, model)
    assert [
        (row.paragraph_index, row.family, row.confirmed)
        for row in findings_df.collect()
    ] == [
        (1, "proprietary", True),
        (2, "GPL", False),
    ]
    assert document_licenses(docs, findings_df).select(
        "families", "unconfirmed"
    ).first() == (["proprietary"], 1)


def test_scan_plan_has_no_shuffle_or_python_udf(spark, model, sample_dir):
    plan = get_executed_plan(
        scan_paragraphs(queries.read_table(spark, sample_dir, "documents"), model)
    )
    assert not any(
        keyword in plan for keyword in ("Exchange", "Python", "Arrow", "RDD")
    )
    assert plan.count("regexp_extract_all") == 1


def test_edge_case_rows_have_unknown_license(spark, model):
    docs = create_edge_case_documents_df(spark)
    actual = (
        document_licenses(docs, scan_paragraphs(docs, model)).drop("doc_id").collect()
    )
    assert actual == [("unknown", 0.0, [], 0)] * docs.count()
    assert document_licenses(
        create_documents_df(spark, []),
        scan_paragraphs(create_documents_df(spark, []), model),
    ).isEmpty()
