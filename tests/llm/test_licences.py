"""Tests that licence detection ignores formatting but rejects modified terms. Copyright holders are fictional."""

from __future__ import annotations

import textwrap
from importlib.metadata import files

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, with_conflicting_columns
from tidemark.llm import licences
from tidemark.llm.licences import (
    canonicalize_lines,
    canonicalize_text,
    load_known_licences,
    scan_licences,
)


def canonicalize(text):
    return canonicalize_text(canonicalize_lines(text))


@pytest.fixture(scope="module")
def full_texts(spark):
    return {
        name: text
        for name, text in load_known_licences(spark).collect()
        if len(text) > 150
    }


def test_canonicalization_ignores_line_wrapping(full_texts):
    for text in full_texts.values():
        for width in range(30, 130):
            paragraphs = (
                text.replace("\n2. ", "\n\n2. ")
                .replace("\n3. ", "\n\n3. ")
                .split("\n\n")
            )
            wrapped = "\n".join(
                textwrap.fill(paragraph, width) for paragraph in paragraphs
            )
            assert canonicalize(textwrap.indent(wrapped, " * ")) == canonicalize(text)


def test_no_two_licences_share_a_canonical_text(spark):
    entries = {
        (canonicalize(text), name)
        for name, text in load_known_licences(spark).collect()
    }
    assert len(entries) == len(dict(entries))


def test_matches_variants_but_not_modified_terms(frame, full_texts):
    mit = full_texts["MIT"]
    bsd = full_texts["BSD-3-Clause"]
    mit_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace('"AS IS"', "“AS IS”")
        .replace(" and ", " & ")
    )
    bsd_variant = (
        bsd.replace("1. ", "(a) ")
        .replace("2. ", "* ")
        .replace("3. ", "(c) ")
        .replace("HOLDER", "OWNER")
    )
    texts = [
        f"Copyright (c) 2024 Some Body\r\n\r\n{mit_variant.upper()}",
        f"/* © 1999-2001, Any One.\n * All rights reserved.\n{bsd_variant}*/",
        mit.replace("without restriction", "with restrictions"),
        f"{mit}\nThe Software shall be used for good.",
        "Some prose.\n// SPDX-License-Identifier: Apache-2.0\nMore prose.\nLicenced under CC BY-NC 4.0.",
        "This is not released under the MIT License.",
    ]
    assert collect_sorted_rows(
        scan_licences(frame(DOCS_SCHEMA, *enumerate(texts))),
        "doc_id",
        "licence",
        "licences",
    ) == [
        (0, "MIT", ["MIT"]),
        (1, "BSD-3-Clause", ["BSD-3-Clause"]),
        (2, None, []),
        (3, None, []),
        (4, None, ["Apache-2.0", "CC-BY-NC-4.0"]),
        (5, None, []),
    ]


@pytest.mark.parametrize(
    "opening",
    [
        "Copyright Some Foundation and other contributors",
        "Copyright (c) 2009 Some Body. All\nrights reserved.",
        "# Copyright Some Body. All rights\n# reserved.",
    ],
)
def test_ignores_undated_or_wrapped_copyright_notice(full_texts, opening):
    assert canonicalize(f"MIT License\n{opening}\n{full_texts['MIT']}") == canonicalize(
        f"MIT License\n{full_texts['MIT']}"
    )


def test_ignores_holder_name_in_endorsement_clause(full_texts):
    bsd = " ".join(full_texts["BSD-3-Clause"].split())
    bsd_with_holder = bsd.replace(
        "name of the copyright holder", "name of Some Body, Inc."
    )
    assert bsd_with_holder != bsd
    assert canonicalize(bsd_with_holder) == canonicalize(bsd)


def test_matches_long_licence_by_digest(frame):
    pyarrow_licence = next(
        file for file in files("pyarrow") if file.name == "LICENSE.txt"
    ).read_text(encoding="utf-8")
    apache = "".join(pyarrow_licence.partition("END OF TERMS AND CONDITIONS")[:2])
    docs = frame(
        DOCS_SCHEMA,
        (0, apache),
        (1, apache.replace("License", "LICENCE")),
        (2, apache.replace("irrevocable", "")),
    )
    assert collect_sorted_rows(scan_licences(docs), "doc_id", "licence") == [
        (0, "Apache-2.0"),
        (1, "Apache-2.0"),
        (2, None),
    ]


def test_scan_digests_can_be_reused_as_catalogue(frame):
    catalogue_df = scan_licences(frame(DOCS_SCHEMA, (0, "Do as you like"))).selectExpr(
        "'Own' AS licence", "digest"
    )
    docs = frame(DOCS_SCHEMA, (1, "do as\nyou LIKE!"), (2, "Do as I like"))
    assert collect_sorted_rows(
        scan_licences(docs, catalogue_df), "doc_id", "licence"
    ) == [(1, "Own"), (2, None)]


@pytest.mark.parametrize("broadcast_digests", [1000, 0])
def test_handles_edge_case_rows_with_custom_catalogue(
    frame, monkeypatch, broadcast_digests
):
    monkeypatch.setattr(licences, "BROADCAST_DIGESTS", broadcast_digests)
    entries = [
        ("B", "Do as you like"),
        ("A", "do as you LIKE!"),
        ("A", "Do as you like"),
        ("C", ""),
        (None, "x"),
    ]
    rows = [(None, "Do as\nyou like."), (1, None), (2, " ... "), (3, "x"), (3, "x")]
    rows.append((4, "x\n" * 99_999 + "Do as you like"))
    result_df = scan_licences(
        with_conflicting_columns(frame(DOCS_SCHEMA, *rows)),
        frame("licence string, text string", *entries),
    )
    assert collect_sorted_rows(
        result_df.selectExpr("doc_id", "length(digest)", "licence", "licences")
    ) == [
        (None, 32, "A", ["A", "B"]),
        (1, None, None, []),
        (2, None, None, []),
        (3, 32, None, []),
        (4, 32, None, ["A", "B"]),
    ]
    assert scan_licences(frame(DOCS_SCHEMA)).isEmpty()
