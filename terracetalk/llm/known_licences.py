"""Reference texts and notices of widely used licences, keyed by SPDX identifier."""

import re
from collections.abc import Iterator
from itertools import product
from pathlib import Path

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Canonical digests of published texts that are too long to keep in ``licence_texts``, computed by
# ``licences.load_licences_from_folder``. Apache-2.0 has three variants: the full text, the text
# without the appendix, and the text without either the appendix or the end-of-terms line.
LONG_LICENCE_DIGESTS = (
    ("Apache-2.0", "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6"),
    ("Apache-2.0", "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9"),
    ("Apache-2.0", "8fc89300d6144d798e99174525314a7abbea202e511feb0823b819c3612a6376"),
    (
        "Artistic-1.0-Perl",
        "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    ),
    ("CC0-1.0", "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336"),
    ("GFDL-1.2", "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de"),
    ("GFDL-1.3", "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723"),
    ("GPL-1.0", "7322acc694eca8d3f7afe8d8217075356a4a367594faa308e0173f8548438a49"),
    ("GPL-2.0", "6b0593b5fafa9ab7a6f7dbaabdb9ef339a4011dafc15d1a157cd626b5adac273"),
    ("GPL-3.0", "875df70df17167d49eb375b5d7eeec9a3f83e3c2b160e2349a2edf6879c38a64"),
    ("LGPL-2.0", "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62"),
    ("LGPL-2.1", "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb"),
    ("LGPL-3.0", "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d"),
    ("MPL-1.1", "d912aaecc36440db68dd128bd8d5a69ed6bc27014648605ff1d20c17ac6e2120"),
    ("MPL-2.0", "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61"),
)

# Opening phrases and version prefixes used to generate notice variants.
_SUBJECTS = ("", "This work is", "This project is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under")
_VERSION_WORDS = ("", "v", "version")

# Titles of unversioned licences.
_TITLES = {
    "0BSD": ("the Zero-Clause BSD License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License", "the MIT License (MIT)"),
    "Unlicense": ("the Unlicense",),
    "Zlib": ("the zlib License",),
}
# Titles and versions of each licence family.
_FAMILIES = {
    "AGPL": (("the GNU Affero General Public License", "the AGPL"), ("3.0",)),
    "Apache": (("the Apache License",), ("2.0",)),
    "CC0": (("Creative Commons Zero",), ("1.0",)),
    "EPL": (("the Eclipse Public License",), ("1.0", "2.0")),
    "GPL": (("the GNU General Public License", "the GPL"), ("2.0", "3.0")),
    "LGPL": (("the GNU Lesser General Public License", "the LGPL"), ("2.1", "3.0")),
    "MPL": (("the Mozilla Public License",), ("1.1", "2.0")),
}
# Creative Commons licence types and versions.
_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def iter_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield a ``(licence, text)`` pair for each variant of a notice or bundled licence text."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    titles = list(_iter_licence_titles())
    for licence in dict(titles):
        yield licence, f"SPDX-License-Identifier: {licence}"
        titles.append((licence, licence))
    for (licence, title), subject, verb in product(titles, _SUBJECTS, _VERBS):
        yield licence, f"{subject} {verb} {title}."
    for path in sorted(Path(__file__).with_name("licence_texts").glob("*.txt")):
        licence_titles = _TITLES.get(path.stem, ())
        headings = (
            "",
            *licence_titles,
            *(title.removeprefix("the ") for title in licence_titles),
        )
        raw_text = path.read_text(encoding="utf-8")
        for heading, terms in product(
            headings, {raw_text, re.sub(r"(?m)^\d\.", "*", raw_text)}
        ):
            yield path.stem, f"{heading}\n{terms}"


def _iter_licence_titles() -> Iterator[tuple[str, str]]:
    for licence, titles in _TITLES.items():
        yield from product([licence], titles)
    for family, (titles, versions) in _FAMILIES.items():
        for title, prefix, version in product(titles, _VERSION_WORDS, versions):
            for number in dict.fromkeys([version, version.removesuffix(".0")]):
                yield f"{family}-{version}", f"{title}, {prefix} {number}"
    for code, terms in _COMMONS_TERMS.items():
        for (version, jurisdiction), article in product(
            _COMMONS_VERSIONS.items(), ("a", "the")
        ):
            title = (
                f"{article} Creative Commons {terms} {version} {jurisdiction} License"
            )
            yield f"CC-{code}-{version}", title
