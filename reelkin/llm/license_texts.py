"""Built-in license texts and notices, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from itertools import product

# License names as they appear in titles and one-line notices.
_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Zlib": ["zlib License"],
    "Unlicense": [],
    "Artistic-1.0-Perl": [],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}
_VERSIONED_NAMES = {
    "Apache": ("Apache License", ["2.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.0", "2.1", "3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CODES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# A one-line notice is any combination of these subjects, verbs and articles, followed by a license name.
_NOTICE_PREFIXES = (
    ["", "This work is", "This project is", "This software is", "This file is"],
    ["licensed under", "released under", "distributed under", "available under"],
    ["", "a", "the", "the terms of the"],
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Copies of long licenses often omit the appendix that follows this line.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Licenses up to this length have no title of their own, but copies often add one.
_SHORT_LICENSE_CHARS = 2_000


def load_license_texts(kind: str) -> dict[str, str]:
    """Load full licenses (`kind` is ``texts``) or standard file headers (``headers``), keyed by identifier."""
    files = sorted(
        (resources.files(__package__) / "known_licenses" / kind).iterdir(), key=str
    )
    return {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in files
    }


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    yield from _NAMES.items()
    for code, (name, versions) in _VERSIONED_NAMES.items():
        for version in versions:
            variants = product(
                [name, code],
                ["version", "v", ""],
                {version, version.removesuffix(".0")},
            )
            names = sorted(map(" ".join, variants))
            yield f"{code}-{version}", names
            if name.startswith("GNU"):
                yield f"{code}-{version}-only", [f"{name} only" for name in names]
                yield f"{code}-{version}-or-later", [
                    f"{name} or later" for name in names
                ]
    for code, (version, jurisdiction) in product(
        _CC_CODES, [("3.0", "Unported"), ("4.0", "International")]
    ):
        name = " ".join(
            ["Creative Commons", *map(_CC_TERMS.get, code.split("-")), version]
        )
        yield f"CC-{code}-{version}", [
            name,
            f"{name} License",
            f"{name} {jurisdiction} License",
        ]


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every known variant of each license."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    texts = load_license_texts("texts")
    headers = load_license_texts("headers")
    yield from [*texts.items(), *headers.items()]
    for license_id, text in texts.items():
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        yield from (
            [(license_id, terms), (license_id, terms + end_marker)]
            if end_marker
            else []
        )
    prefixes = ["License:", *map(" ".join, product(*_NOTICE_PREFIXES))]
    for license_id, names in _iter_license_names():
        titles = [*names, *(f"The {name}" for name in names)]
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        yield from ((license_id, title) for title in titles if "License" in title)
        for prefix, name in product(prefixes, [license_id, *names]):
            yield license_id, f"{prefix} {name}"
        for title, text in product(
            titles, [texts.get(license_id), headers.get(license_id)]
        ):
            if text and len(text) <= _SHORT_LICENSE_CHARS:
                yield license_id, f"{title}\n\n{text}"
