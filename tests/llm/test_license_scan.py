"""Tests for the license classifier on synthetic sentences outside its training data."""

import textwrap

import pytest

from quoteloom.llm import queries
from quoteloom.llm.license_notices import NOTICES, UNKNOWN
from quoteloom.llm.license_scan import (
    classify_paragraphs,
    fit_license_model,
    scan_licenses,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    read_document_texts,
    write_corpus,
)

_UNSEEN_NOTICES = {
    "This project is licensed under the MIT license, see the file COPYING.": "MIT",
    "// licensed under the apache license version 2.0; see NOTICE": "Apache",
    "The tool is distributed under the GNU General Public License, version 2.": "GPL",
    "Our library is licensed under the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Photo licensed under CC BY-SA 3.0": "CC-BY-SA",
    "It is licensed under a Creative Commons Attribution-NonCommercial 4.0 licence": "CC-BY-NC",
    "Code is distributed under the BSD 2-Clause License.": "BSD",
    "Copyright 2019 Acme Ltd. ALL RIGHTS RESERVED": "proprietary",
    "These files are subject to the terms of the Mozilla Public License.": "MPL",
    "He lost his fishing license in the river.": UNKNOWN,
    "A general spoke to the public about version 3 of the plan.": UNKNOWN,
    "Er kam mit dem Zug und ging mit uns essen.": UNKNOWN,
    "They reserved all the tables, as was their right.": UNKNOWN,
    generate_prose("no notice", 3000): UNKNOWN,
}

# Held-out set: do not tune the templates or the training on these examples.
_HELD_OUT_NOTICES = {
    "The contents of this repository are made available under the MIT License.": "MIT",
    "# This module is released under the terms of the MIT licence": "MIT",
    "You can use this toolkit under the Apache License 2.0.": "Apache",
    "/* SPDX-License-Identifier: Apache-2.0 */": "Apache",
    "Use of this file is governed by a BSD-style license found in the root folder.": "BSD",
    "The parser is available under the BSD 3-Clause License (see LICENSE.txt).": "BSD",
    "This game comes to you under the terms of the GNU General Public License.": "GPL",
    "All firmware in this folder is released under the GNU GPL v3 or later.": "GPL",
    "The bindings fall under the GNU Lesser General Public License, version 3.": "LGPL",
    "This web app is published under the GNU Affero General Public License v3.": "AGPL",
    "The add-on is offered under the Mozilla Public License, version 2.0.": "MPL",
    "Figures and tables in this article are licensed under CC BY 3.0.": "CC-BY",
    "Text is shared under a Creative Commons Attribution-ShareAlike 3.0 License.": "CC-BY-SA",
    "These lecture notes are licensed under CC BY-NC-SA 2.5 by their author.": "CC-BY-NC",
    "The recording is licensed under CC BY-ND 2.0.": "CC-BY-ND",
    "(c) 2004-2021 Northwind Press. All rights reserved worldwide.": "proprietary",
    "No part of this book may be reproduced without written permission.": "proprietary",
    "The data set is dedicated to the public domain under CC0.": "public-domain",
    "The board revoked the surgeon's license after a public hearing.": UNKNOWN,
    "Prisoners were released under the terms of the treaty.": UNKNOWN,
    "Restart the Apache web server after you modify this file.": UNKNOWN,
    "A gnu is a large antelope, and the lesser kudu is a smaller one.": UNKNOWN,
    "Permission to land was granted by the tower at noon.": UNKNOWN,
    "Researchers at MIT released a new version of their robot.": UNKNOWN,
    "The redistribution of land changed the rights of all farmers.": UNKNOWN,
    "Taxis must be licensed under the rules of the county.": UNKNOWN,
}

# MIT license text with its original wording and line breaks, and a fictional copyright holder.
_MIT_GRANT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
_MIT_FILE = f"""\
MIT License

Copyright (c) 2020 Acme Ltd.

{_MIT_GRANT}
The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(spark)


def test_classifies_unseen_notices_and_labels_other_text_unknown(spark, model):
    result_df = scan_licenses(documents(spark, enumerate(_UNSEEN_NOTICES)), model)
    assert_rows_equal(
        result_df.select("doc_id", "license"), enumerate(_UNSEEN_NOTICES.values())
    )


def test_held_out_errors_are_rare_and_labelled_unknown(spark, model):
    result_df = scan_licenses(documents(spark, enumerate(_HELD_OUT_NOTICES)), model)
    predictions = [
        family for _, family in sorted(result_df.select("doc_id", "license").collect())
    ]
    errors = {
        text: family
        for text, family in zip(_HELD_OUT_NOTICES, predictions)
        if family != _HELD_OUT_NOTICES[text]
    }
    assert len(errors) <= 0.15 * len(_HELD_OUT_NOTICES)
    assert set(errors.values()) <= {UNKNOWN}


def test_detects_all_sample_notices_without_false_positives(
    spark, larger_sample_dir, model
):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public",
        "MIT": "MIT License",
        "proprietary": "rights reserved",
    }
    expected = [
        (doc_id, [family for family, phrase in phrases.items() if phrase in text])
        for doc_id, text in read_document_texts(larger_sample_dir).items()
    ]
    result_df = scan_licenses(
        queries.read_corpus_table(spark, larger_sample_dir), model
    )
    assert_rows_equal(result_df.select("doc_id", "families"), expected)


def test_query_detects_hard_wrapped_notices(spark, tmp_path):
    cases = {
        _MIT_FILE: ("MIT", 1),
        _MIT_FILE.replace("\n", "\r\n"): ("MIT", 1),
        textwrap.indent(_MIT_FILE, " * ", lambda _: True): ("MIT", 1),
        f"{generate_prose(1, 3000)}\n{_MIT_GRANT}{generate_prose(2, 3000)}": ("MIT", 1),
        f"{NOTICES['GPL'][0]}\nAll rights reserved.\n{_MIT_GRANT}": (
            "GPL,MIT,proprietary",
            3,
        ),
    }
    result_df = queries.license_scan(spark, write_corpus(tmp_path, enumerate(cases)))
    expected = [(doc_id, *case) for doc_id, case in enumerate(cases.values())]
    assert_rows_equal(result_df.select("doc_id", "families", "n_notices"), expected)


def test_notice_counts_once_with_correct_family_at_any_wrap_width(spark, model):
    cases = {
        textwrap.fill(text, width): family
        for family, texts in NOTICES.items()
        for text in texts
        for width in range(20, 81)
    }
    result_df = scan_licenses(documents(spark, enumerate(cases)), model)
    expected = [(doc_id, [family], 1) for doc_id, family in enumerate(cases.values())]
    assert_rows_equal(result_df.select("doc_id", "families", "n_notices"), expected)


def test_prediction_is_confirmed_only_with_template_match(spark, model):
    text = f"{generate_prose(1)}\n\nLicensed under the\nMIT License, more or less.\n\nAll rights reserved."
    docs = documents(spark, [(1, text)])
    result_df = classify_paragraphs(
        docs, model, paragraph_break=r"\n\n", min_template_share=0.9
    )
    assert_rows_equal(
        result_df.select("paragraph_no", "family", "template_share", "confirmed"),
        [(1, "MIT", 0.75, False), (2, "proprietary", 1.0, True)],
    )


def test_scans_every_edge_case_row(odd_docs, model):
    actual = collect_sorted_rows(
        scan_licenses(odd_docs, model).select("doc_id", "license", "n_notices")
    )
    assert actual == [
        (None, UNKNOWN, 0),
        *[(1, "MIT", 1)] * 2,
        (1, UNKNOWN, 0),
        (2, UNKNOWN, 0),
    ]
