"""Tests for license detection: any formatting, but exact wording only. All names are fictional."""

import re
import textwrap

import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from txnrisk.llm.known_licenses import TEXTS
from txnrisk.llm.licenses import known_licenses, read_licenses, scan_licenses
from txnrisk.llm.plans import document_licenses, read_corpus_table

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def rewrapped(text: str, margin: str = "") -> str:
    return textwrap.indent(textwrap.fill(" ".join(text.split()), 60), margin)


def collect_detected_licenses(spark, texts: list[str], catalog_df=None) -> list[tuple]:
    detected_df = scan_licenses(documents(spark, enumerate(texts)), catalog_df).sort(
        "doc_id"
    )
    return [(row.license, row.licenses) for row in detected_df.collect()]


@pytest.mark.parametrize("is_large", [False, True])
def test_full_text_match_ignores_formatting_but_not_wording(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    bulleted = re.sub(r"(?m)^\d\.", "  *", bsd).replace("HOLDER", "OWNER")
    cases = {
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Ann Example\n{mit}": "MIT",
        f"/*\n * © Bob & Co.\n{rewrapped(mit.upper(), ' * ')}\n */".replace(
            "\n", "\r\n"
        ): "MIT",
        mit.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" AND", " &"): "MIT",
        f"Copyright 1999-2004, Example Ltd.\nAll rights reserved.\n{bulleted}": "BSD-3-Clause",
        rewrapped(TEXTS["Apache-2.0"].replace("http:", "https:"), "# "): "Apache-2.0",
        mit.replace("free of charge", "for a fee"): None,
        f"{mit}\nThe Software shall not be used on Tuesdays.": None,
        mit[:-20]: None,
    }
    assert [
        license_id for license_id, _ in collect_detected_licenses(spark, list(cases))
    ] == list(cases.values())


def test_detects_notices_embedded_in_longer_text(spark):
    article = generate_text(0, 300)
    cases = {
        f"{article}\nreleased under the MIT licence\n{article}": ["MIT"],
        f"{article}\n\n{TEXTS['MPL-2.0']}\n{article}\nAll Rights Reserved": [
            ALL_RIGHTS_RESERVED,
            "MPL-2.0",
        ],
        f"// SPDX-License-Identifier: GPL-2.0\n{article}": ["GPL-2.0"],
        f"{article}\nThis is not released under the MIT License.": [],
    }
    assert collect_detected_licenses(spark, list(cases)) == [
        (None, licenses) for licenses in cases.values()
    ]


def test_detects_license_headers_in_source_code(spark):
    lgpl_notice = (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version."
    )
    headers = {
        textwrap.indent(TEXTS["Apache-2.0"], "# "): ["Apache-2.0"],
        rewrapped(lgpl_notice, " * "): ["LGPL-2.1-or-later"],
        rewrapped(lgpl_notice.replace("you can", "you cannot"), " * "): [],
        "// SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0-only"],
    }
    files = [
        f"# Copyright 2031 Ann Example\n#\n{header}\n#\nimport os\n"
        for header in headers
    ]
    assert collect_detected_licenses(spark, files) == [
        (None, licenses) for licenses in headers.values()
    ]


def test_reads_catalog_from_directory(spark, tmp_path):
    license_texts = {
        "Long-1.0.txt": generate_text(1, 6000),
        "Short": generate_text(2, 30),
    }
    for filename, text in license_texts.items():
        (tmp_path / filename).write_text(f"Copyright (c) <year> <owner>\n\n{text}\n")
    catalog_df = known_licenses(spark).union(read_licenses(spark, str(tmp_path)))
    detected = collect_detected_licenses(
        spark, [*map(rewrapped, license_texts.values()), TEXTS["Zlib"]], catalog_df
    )
    assert [license_id for license_id, _ in detected] == ["Long-1.0", "Short", "Zlib"]


def test_identifies_every_known_license_text(spark):
    licenses, texts = zip(*collect_sorted_rows(known_licenses(spark)))
    assert (
        tuple(license_id for license_id, _ in collect_detected_licenses(spark, texts))
        == licenses
    )


def test_supports_custom_catalog(spark):
    entries = [
        ("B", "Use it freely."),
        ("A", "use it  FREELY"),
        ("Empty", "..."),
        ("Null", None),
    ]
    schema = {"license": "string", "text": "string"}
    catalog_df = make_df(spark, [dict(zip(schema, entry)) for entry in entries], schema)
    texts = ["Use it, freely!", "", TEXTS["MIT"]]
    assert collect_detected_licenses(spark, texts, catalog_df) == [
        ("A", ["A"]),
        (None, []),
        (None, []),
    ]


def test_edge_case_rows_have_no_license(spark):
    detected_df = scan_licenses(documents(spark, make_edge_case_rows())).drop("digest")
    assert_same_rows(
        detected_df, [(doc_id, None, []) for doc_id, _ in set(make_edge_case_rows())]
    )


def test_detects_licenses_in_sample_data(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            doc_id,
            [
                license_id
                for line, license_id in notices.items()
                if line in text.split("\n")
            ],
        )
        for doc_id, text in collect_sorted_rows(
            read_corpus_table(spark, sample_dir).select("doc_id", "text")
        )
    ]
    assert any(licenses for _, licenses in expected)
    assert_same_rows(
        document_licenses(spark, sample_dir).select("doc_id", "licenses"), expected
    )
