"""Test that licence detection accepts formatting and spelling variants but not modified terms."""

import random
import re
import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from terracetalk.llm import known_licences
from terracetalk.llm.licences import (
    EQUIVALENT_SPELLINGS,
    load_common_licences,
    load_licences_from_folder,
    scan_licences,
)
from terracetalk.llm.queries import document_licences
from terracetalk.storage.scratch import store
from tests.llm.corpus import create_documents_df, with_clashing_columns
from tests.support import physical_plan, read_source_rows

TEXTS = Path(known_licences.__file__).with_name("licence_texts")
MIT, BSD = ((TEXTS / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause"))
RESERVED = known_licences.ALL_RIGHTS_RESERVED


@pytest.fixture(scope="module")
def known(spark):
    return store(load_common_licences(spark))


def scan(spark, licences_df, texts):
    rows = scan_licences(
        create_documents_df(spark, enumerate(texts)), licences_df
    ).collect()
    return [(row.licence, row.notices) for row in sorted(rows)]


def test_matches_formatting_and_spelling_variants(spark, known):
    # The copyright holders are fictional.
    respelled = MIT.replace("sublicense", "sub-licence").replace("HOLDERS", "Owners")
    variants = [
        f"The MIT Licence (MIT)\n\nCopyright (c) 2019-2021 Ada Example\n© Example Ltd\n\n{MIT}",
        "\r\n".join(
            f" * {line}"
            for line in ["Copyright 2020 Someone", *MIT.upper().split("\n")]
        ),
        respelled.replace('"', "”").replace(" and ", " & "),
        textwrap.fill(MIT, 17),
    ]
    assert scan(spark, known, variants) == [("MIT", [])] * 4
    notice = f"Copyright <year> <owner>\nAll rights reserved.\n{BSD}"
    assert scan(spark, known, [notice]) == [("BSD-3-Clause", [RESERVED])]


def test_matches_equivalent_spellings_across_line_breaks(spark, known):
    apache = (TEXTS / "Apache-2.0.txt").read_text()
    variants = [
        MIT.replace("COPYRIGHT HOLDERS", "COPYRIGHT\nOWNERS"),
        apache.replace("License", "Li-\ncence"),
    ]
    assert MIT not in variants
    assert [licence for licence, _ in scan(spark, known, variants)] == [
        "MIT",
        "Apache-2.0",
    ]


def test_does_not_match_modified_terms(spark, known):
    variants = [
        MIT.replace("hereby granted", "hereby not granted"),
        MIT + "The Software shall not be sold.",
        MIT[:-40],
        "Not released under the MIT License.",
        "Licensed under the Apache License, Version 3.0.",
    ]
    assert scan(spark, known, variants) == [(None, [])] * 5


def test_strips_copyright_statement_but_keeps_rest_of_line(spark, known):
    # The copyright holders are fictional.
    one_line = " ".join(MIT.split())
    non_commercial = "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]
    cases = {
        "© 2020 Foo. Licensed under CC BY-NC 4.0.": non_commercial,
        "(c) 2020 J. R. Foo, Inc. Licensed under CC BY-NC 4.0": non_commercial,
        "Copyright (c) 2020 Foo. All rights reserved.": (RESERVED, [RESERVED]),
        "© 2020 Foo, all rights reserved. Released under MIT.": (
            "MIT",
            [RESERVED, "MIT"],
        ),
        f"Copyright (c) 2020 Foo {one_line}": ("MIT", []),
        f"The MIT License (MIT) Copyright © 2019-present ada example {one_line}": (
            "MIT",
            [],
        ),
        f"Copyright 2020 The Foo Institute for Bars <a@foo.invalid> and others\n{MIT}": (
            "MIT",
            [],
        ),
        f"Copyright 2020 Foo. Commercial use and model training are forbidden.\n{MIT}": (
            None,
            [],
        ),
        f"Copyright 2020 Foo Ltd. Scraping disallowed.\n{MIT}": (None, []),
        f"COPYRIGHT 2020 FOO - NOT FOR RESALE\n{MIT}": (None, []),
    }
    assert dict(zip(cases, scan(spark, known, cases))) == cases


def test_matches_terms_with_named_copyright_holder(spark, known):
    # The company is fictional.
    bsd_with_holder = (
        BSD.replace("the copyright holder nor", "Example Widgets Ltd. nor")
        .replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE WIDGETS")
        .replace("THE COPYRIGHT HOLDER OR", "EXAMPLE WIDGETS OR")
    )
    variants = [bsd_with_holder, re.sub(r"\d\.", "*", bsd_with_holder)]
    assert scan(spark, known, variants) == [("BSD-3-Clause", [])] * 2


def test_digests_match_reference_canonicaliser(spark, known):
    rng = random.Random(1)
    tokens = [
        *EQUIVALENT_SPELLINGS,
        "&",
        "Größe",
        "x1",
        "日本",
        "--",
        "\n",
        "\r\n",
        '"(a)"',
        "©",
    ]
    terms = [
        "Terms " + " x".join(rng.choices(tokens, k=30)).title() for _ in range(200)
    ]
    statements = [
        "",
        "# Copyright 1999, 2004 Ada Example\n",
        "© Foo; ",
        "(C) 2020 Foo Bar. ",
    ]

    def reference_digest(text):
        text = "".join(filter(str.isalnum, text.lower().replace("&", "and")))
        for old, new in EQUIVALENT_SPELLINGS.items():
            text = text.replace(old.replace(" ", ""), new.replace(" ", ""))
        return sha256(text.encode()).hexdigest()

    df = create_documents_df(
        spark, enumerate(rng.choice(statements) + text for text in terms)
    )
    actual = [row.digest for row in sorted(scan_licences(df, known).collect())]
    assert actual == list(map(reference_digest, terms))


def test_each_digest_maps_to_one_licence(known):
    assert known.distinct().count() == known.select("digest").distinct().count()


def test_loads_custom_licences_from_folder(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use it whilst\nthe organisation lasts.")
    (tmp_path / "Blank.txt").write_text("Copyright 2020 Nobody\n")
    custom_licences = load_licences_from_folder(spark, str(tmp_path))
    texts = ["use it,\nwhile the organization lasts", ""]
    assert scan(spark, custom_licences, texts) == [("Own-1.0", []), (None, [])]


def test_edge_case_documents(spark, known):
    long_text = (
        "word " * 400_000
        + "\n// SPDX-License-Identifier: ISC\nlicenced under cc by 4.0\n"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "\n?!\n"),
        (4, long_text),
        *[(None, "All rights reserved")] * 2,
    ]
    df = with_clashing_columns(
        create_documents_df(spark, rows), "licence", "lines", "name"
    )
    actual = scan_licences(df, known).orderBy("doc_id").drop("digest").collect()
    assert actual == [
        (None, RESERVED, [RESERVED]),
        *[(doc_id, None, []) for doc_id in (1, 2, 3)],
        (4, None, ["CC-BY-4.0", "ISC"]),
    ]
    assert scan(spark, known, []) == []


def test_detects_sample_document_notices_without_python_udfs(spark, medium_source):
    notices = {
        "All rights reserved.": RESERVED,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    expected = {
        doc_id: sorted({notices[line] for line in text.split("\n") if line in notices})
        for doc_id, text, *_ in read_source_rows(medium_source, "documents")
    }
    actual = document_licences(spark, medium_source)
    assert not re.search("Python|Pandas|Arrow", physical_plan(actual))
    assert {row.doc_id: row.notices for row in actual.collect()} == expected
    assert any(expected.values())
