"""Test licence scanning: text normalization, edits that prevent a match, and match scopes.

The copyright holders and modified licences in this module are fictional.
"""

import re
import textwrap
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelkin.llm import queries
from reelkin.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    iter_known_texts,
    load_license_texts,
)
from reelkin.llm.licenses import EQUIVALENT_SPELLINGS, scan_licenses
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    assign_doc_ids,
    make_edge_case_documents,
    words,
    write_tables,
)


def as_comment(text: str) -> str:
    return (
        "/*\r\n" + "".join(f" * {line}\r\n" for line in textwrap.wrap(text, 37)) + " */"
    )


TEXTS = load_license_texts("texts")
HEADERS = load_license_texts("headers")
MIT = TEXTS["MIT"].strip()
BSD = TEXTS["BSD-3-Clause"]
COMMENTED_APACHE_HEADER = textwrap.indent(HEADERS["Apache-2.0"], "# ", bool)
CASES = [
    *((text, [(name, "document")]) for name, text in TEXTS.items()),
    *(
        (text, [(name, "document" if "\n\n" in text else "paragraph")])
        for name, text in HEADERS.items()
    ),
    (TEXTS["Apache-2.0"].partition("APPENDIX")[0], [("Apache-2.0", "document")]),
    (
        re.sub(
            "51 Franklin Street, Fifth Floor",
            "59 Temple Place, Suite 330",
            TEXTS["GPL-2.0"],
        ),
        [("GPL-2.0", "document")],
    ),
    (
        f"Third-party terms:\n\n{TEXTS['LGPL-3.0']}\nThat is all.",
        [("LGPL-3.0", "passage")],
    ),
    (
        re.sub(r"(?i)the\scopyright\sholders?", "Example, Inc.", BSD),
        [("BSD-3-Clause", "document")],
    ),
    (
        f"#!/usr/bin/env python\n{COMMENTED_APACHE_HEADER}import os",
        [("Apache-2.0", "paragraph")],
    ),
    (
        f"#!/bin/sh\n# A tool.\n# Copyright 2020 Acme\n#\n{COMMENTED_APACHE_HEADER}\nexit",
        [("Apache-2.0", "passage")],
    ),
    *(
        (notice, [("MIT", "line")])
        for notice in ("MIT License", "License: MIT", "## The MIT License (MIT)")
    ),
    ("Copyright 2020 Acme, Inc. Licensed under the MIT License.", [("MIT", "line")]),
    (
        "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND Zlib\nMIT or ISC",
        [("Apache-2.0", "line"), ("MIT", "line"), ("Zlib", "line")],
    ),
    (
        f"The MIT Licence\n\nCopyright (c) 2020 A. Person\n© 2021 B\n\n{MIT.upper()}\n",
        [("MIT", "document")],
    ),
    (
        MIT.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "),
        [("MIT", "document")],
    ),
    (f"code();\n\n{as_comment(MIT)}\n \nmore();", [("MIT", "paragraph")]),
    (
        "Copyright 1999 Example Ltd.\nAll rights reserved.\n\n"
        + BSD.replace("1.", "*").replace("2.", "(b)").replace("holder or", "owner\nor"),
        [("BSD-3-Clause", "document")],
    ),
    (
        f"# Tool\n\nUse it.\n\nCopyright 2020 B\n\n{MIT}\n\nThanks.\n\n{MIT}",
        [("MIT", "passage")],
    ),
    (
        f"{HEADERS['Apache-2.0']}\n\n{TEXTS['ISC']}",
        [("Apache-2.0", "passage"), ("ISC", "passage")],
    ),
    (MIT.replace("\n\nThe above", "\n\nIt must be used for good.\n\nThe above"), []),
    ("\n\n".join(MIT.split("\n\n")[::-1]), []),
    ("\n\n".join(MIT.split("\n\n")[:2] * 2), []),
    (f"{MIT} It must be used for good.", []),
    (MIT.replace("without restriction", "with restriction"), []),
    (f"{words(0, 300_000)}\nreleased under the mit licence", [("MIT", "line")]),
    (
        "# SPDX-License-Identifier: GPL-2.0-only\nLicensed under CC BY 4.0.",
        [("CC-BY-4.0", "line"), ("GPL-2.0-only", "line")],
    ),
    (
        "Text.\nAll rights reserved.\nAll rights reserved!",
        [(ALL_RIGHTS_RESERVED, "line")],
    ),
    ("This is not released under the MIT License.", []),
    ("Copyright 2020 Somebody", []),
]


def test_reports_only_complete_license_matches_per_row(spark, tmp_path):
    rows = [(doc_id, *case) for doc_id, case in assign_doc_ids(CASES)] + [
        (*row, []) for row in make_edge_case_documents()
    ]
    rows += [*rows[: len(CASES)], (None, *CASES[1])]
    actual = collect_rows(
        queries.document_licenses(
            spark, write_tables(tmp_path, documents=[r[:2] for r in rows])
        )
    )
    assert_same_rows(
        [(*row[:3], [tuple(match.values()) for match in row[3]]) for row in actual],
        [
            (doc_id, bool(matches), [name for name, _ in matches], matches)
            for doc_id, _, matches in rows
        ],
    )


def test_handles_large_custom_catalog_with_duplicate_and_invalid_entries(
    spark, as_if_large
):
    catalog = [
        ("B", "Do as you please."),
        ("A", "do as you please"),
        ("C", "..."),
        ("D", None),
        (None, "x"),
    ]
    texts = ["DO AS\nYOU PLEASE!", "...", "x"] * 9
    documents_df = spark.createDataFrame(
        assign_doc_ids(texts), "doc_id long, text string"
    )
    actual_df = scan_licenses(
        documents_df, spark.createDataFrame(catalog, "license_id string, text string")
    )
    assert_same_rows(
        actual_df.select("doc_id", "license_ids"), assign_doc_ids([["A"], [], []] * 9)
    )


def test_system_license_files_match_at_document_scope(spark, tmp_path):
    files = [
        file
        for file in Path("/usr/share/common-licenses").glob("*")
        if not file.is_symlink()
    ]
    if not files:
        pytest.skip("The system has no folder of licences.")
    data_dir = write_tables(
        tmp_path, documents=assign_doc_ids([file.read_text() for file in files])
    )
    for doc_id, _, _, [match] in collect_rows(
        queries.document_licenses(spark, data_dir)
    ):
        assert (
            match["license_id"].startswith(files[doc_id].name)
            and match["scope"] == "document"
        )


def plain_form(text: str) -> str:
    lines = (
        line
        for line in text.lower().splitlines()
        if not re.match(r"\W*copyright (\(c\)|\d|\[)", line)
    )
    unnumbered = (
        re.sub(r"^\W*(\d\d?|[a-z]|[ivx]{2,4})[.)](?= +\D)", "", line) for line in lines
    )
    normalized = "".join(filter(str.isalnum, "".join(unnumbered).replace("&", "and")))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = normalized.replace(variant, canonical)
    return normalized


def test_document_and_line_matches_agree_with_reference_normalizer(
    spark, sample_dir, tmp_path
):
    license_lookup = {
        plain_form(text): name
        for name, text in sorted(iter_known_texts(), reverse=True)
    }
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        text.upper().replace("LICENS", "LICENC").replace(", ", " ,  ")
        for text in TEXTS.values()
    ]
    expected = []
    for text in texts:
        candidates = [text] if plain_form(text) in license_lookup else text.splitlines()
        expected.append(
            sorted(
                {
                    license_lookup[key]
                    for key in map(plain_form, candidates)
                    if key in license_lookup
                }
            )
        )
    actual_df = queries.document_licenses(
        spark, write_tables(tmp_path, documents=assign_doc_ids(texts))
    )
    assert_same_rows(
        actual_df.select("doc_id", "license_ids"), assign_doc_ids(expected)
    )
    assert sum(map(bool, expected)) > len(TEXTS) + 10
