import hashlib
import textwrap
from pathlib import Path

import pytest

from rillway.llm import licenses, queries
from rillway.llm.known_licenses import iter_license_digests, iter_license_texts
from rillway.llm.licenses import read_license_texts, scan_licenses
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows
from tests.llm.corpora import LONG_TEXT, documents

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def get_license_text(identifier: str) -> str:
    return next(text for name, text in iter_license_texts() if name == identifier)


def test_license_matching_ignores_formatting_but_not_wording(spark):
    # The copyright holders are fictional.
    mit = "The MIT Licence\r\n\r\nCopyright (c) 2019-2024 Jo Example\r\n\r\n"
    mit += get_license_text("MIT").replace("sublicense", "sub-licence")
    rewrapped = textwrap.fill(get_license_text("MIT").upper(), 31)
    commented = textwrap.indent(
        f"© Example Ltd.\nAll rights reserved.\n{rewrapped}", " * "
    )
    bsd = get_license_text("BSD-3-Clause").replace("1.", "*").replace("2.", "(b)")
    bsd = bsd.replace("HOLDER OR", "OWNER OR").replace('"', "“")
    rows = [
        (1, mit),
        (2, commented),
        (3, bsd),
        (4, get_license_text("MIT").replace("free of charge", "for a fee")),
    ]
    expected = [
        (1, ["MIT"], True),
        (2, ["MIT"], True),
        (3, ["BSD-3-Clause"], True),
        (4, [], False),
    ]
    assert_rows_equal(
        scan_licenses(documents(spark, rows)).drop("canonical_sha256"), expected
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts that Debian installs"
)
def test_matches_long_licenses_by_digest(spark):
    filenames = {"Artistic-1.0-Perl": "Artistic"} | {
        name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-2.0")
    }
    rows, expected = [], []
    for name in dict(iter_license_digests()):
        text = (
            SYSTEM_LICENSES / filenames.get(name, name.removesuffix(".0"))
        ).read_text()
        # The copyright holder is fictional.
        reformatted = textwrap.indent(
            f"Copyright 2024 Jo Example\n{text}".upper(), "# "
        ).replace("\n", "\r\n")
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        for variant, should_match in [
            (text, True),
            (reformatted, True),
            (without_appendix, True),
            (text + "Or not.", False),
        ]:
            expected.append((len(rows), name, should_match))
            rows.append((len(rows), variant))
    results = {
        row.doc_id: row for row in scan_licenses(documents(spark, rows)).collect()
    }
    assert [
        (n, name, results[n].is_license and name in results[n].licenses)
        for n, name, _ in expected
    ] == expected


def test_detects_license_in_source_file_header(spark):
    # Synthetic source file.
    source = """/*
     * Copyright (C) 2021 Jo Example
     *
     * This library is free software; you can redistribute it and/or
     * modify it under the terms of the GNU Lesser General Public
     * License as published by the Free Software Foundation; either
     * version 2.1 of the License, or (at your option) any later version.
     */
    int main() {}
    """
    result = scan_licenses(documents(spark, [(1, source)])).drop("canonical_sha256")
    assert_rows_equal(result, [(1, ["LGPL-2.1-or-later"], False)])


def test_notice_detection_handles_edge_case_rows(spark):
    wrapped = "intro\n\n# This file is licenced under the\n# Mozilla Public License, v. 2.0\n\n"
    wrapped += "// SPDX-License-Identifier: ISC"
    rows = [
        (1, None),
        (2, ""),
        (3, "Not licensed under the MIT License."),
        (4, wrapped),
        (4, wrapped),
    ]
    result = scan_licenses(
        documents(spark, [*rows, (None, LONG_TEXT + "\nReleased under CC-BY-SA 4.0")])
    )
    expected = [
        (1, []),
        (2, []),
        (3, []),
        (4, ["ISC", "MPL-2.0"]),
        (None, ["CC-BY-SA-4.0"]),
    ]
    assert_rows_equal(result.select("doc_id", "licenses"), expected)
    assert (
        result.filter("doc_id = 1").first().canonical_sha256
        == hashlib.sha256().hexdigest()
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_matches_custom_catalogue_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, hot_keys_split, broadcast_limit
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", broadcast_limit)
    (tmp_path / "House-1.0.txt").write_text(
        "Copyright <year> <holder>\nShare this programme & be kind."
    )
    (tmp_path / "Blank.txt").write_text("...")
    docs = documents(
        spark, [*[(n, "share this program\nand be KIND") for n in range(30)], (30, "")]
    )
    result = scan_licenses(docs, read_license_texts(spark, str(tmp_path))).select(
        "doc_id", "licenses"
    )
    assert_rows_equal(result, [*[(n, ["House-1.0"]) for n in range(30)], (30, [])])


def test_query_detects_all_license_notices(spark, small_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
    }
    texts = collect_rows(query_duckdb("SELECT doc_id, text FROM documents", small_dir))
    expected = [
        (
            n,
            ",".join(
                name for line, name in notices.items() if line in text.split("\n")
            ),
        )
        for n, text in texts
    ]
    assert_rows_equal(
        queries.document_licenses(spark, small_dir).select("doc_id", "licenses"),
        expected,
    )
