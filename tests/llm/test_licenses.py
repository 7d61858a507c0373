import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import (
    documents,
    get_executed_plan,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tickloom.llm import texts
from tickloom.llm.license_templates import TEMPLATES, Template
from tickloom.llm.licenses import TemplateAutomaton, LicenseScanner, scan_licenses
from tickloom.llm.queries import license_findings, read_table

NESTED_TEMPLATE = """<<beginOptional>>c<<endOptional>> a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>>
    <<var;name="any";words="0-2">> <<var;name="either";match="a b|a|c c">> b"""
NESTED_TEMPLATE_REGEX = re.compile("c?a(bc?)?.{0,2}(ab|a|cc)b")


def scan_labels(text: str) -> set[str]:
    return {
        label for _, _, label, _ in LicenseScanner(TEMPLATES).scan(text.encode())[1]
    }


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=10, max_size=60))
def test_automaton_matches_regex_across_chunk_boundaries(letters):
    starts = range(len(letters))
    ends = [
        [
            end
            for end in range(len(letters) + 1)
            if NESTED_TEMPLATE_REGEX.fullmatch(letters, start, end)
        ]
        for start in starts
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(texts, "PIECE_BYTES", 5)
        num_words, matches, coverage = LicenseScanner(
            [Template("x", "text", NESTED_TEMPLATE)]
        ).scan(" ".join(letters).encode())
    assert (num_words, matches) == (
        len(letters),
        [
            (start, max(ends[start]) - start, "x", "text")
            for start in starts
            if ends[start]
        ],
    )
    assert (
        coverage
        == len(
            {
                pos
                for start in starts
                for pos in range(start, max(ends[start], default=0))
            }
        )
        / num_words
    )


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: f"{template.label}-{template.kind}"
)
def test_template_matches_original_text_and_rejects_modified_text(template):
    # The copyright holder is fictional.
    license_text = re.sub(
        r'<<var;name="\w+";words="[^"]*">>', "Example Ltd.", template.markup
    )
    license_text = re.sub(
        r'<<var;name="\w+";match="([^"|]*)[^>]*>>', r"\1", license_text
    )
    scanner = LicenseScanner([template])
    for text in (
        re.sub("<<.*?>>", " ", license_text),
        re.sub("(?s)<<beginOptional>>.*?<<endOptional>>", " ", license_text),
    ):
        assert scanner.scan(text.upper().encode())[2] == 1.0
        normalized = " ".join(re.findall(r"\w+", text.lower())).encode()
        anchor = TemplateAutomaton(template.markup).anchor
        assert scanner.scan(normalized.replace(anchor, anchor + b"x"))[1] == []


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under CC BY-NC 4.0.", {"cc-by", "cc-by-nc"}),
        ("# Licensed under the Apache License,\n# Version 2.0", {"apache-2.0"}),
        ("Released under the MIT licence", {"mit"}),
        (
            "distributed under the terms of the GNU Lesser General Public License",
            {"gpl", "lgpl"},
        ),
        ("She studied at MIT. License plates: not all rights are reserved.", set()),
    ],
)
def test_detects_common_license_notices(text, labels):
    assert scan_labels(text) == labels


def test_scans_edge_case_rows(spark):
    samples = [
        None,
        "",
        "cc_by écc by",
        "cc_by écc by",
        "word " * 500_000 + "All\nRIGHTS, reserved",
    ]
    scanned = scan_licenses(with_clashing_columns(documents(spark, samples), "n_words"))
    expected_short = (4, [(0, 2, "cc-by", "phrase")], 0.5)
    expected_long = (500_003, [(500_000, 3, "reserved", "phrase")], 3 / 500_003)
    actual = [
        (row.n_words, row.licenses, row.license_share)
        for row in scanned.drop("text").collect()
    ]
    assert actual == [
        (0, [], 0.0),
        (0, [], 0.0),
        expected_short,
        expected_short,
        expected_long,
    ]
    assert "Exchange" not in get_executed_plan(scanned)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_findings_match_brute_force(spark, medium_dir):
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    phrases = {tuple(phrase.split()): label for phrase, label in labels.items()}
    expected = []
    for row in read_table(spark, medium_dir, "documents").collect():
        words = tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row.text.encode().lower().decode()
            )
        )
        matches = {
            pos: phrases[p]
            for pos in range(len(words))
            for p in phrases
            if words[pos : pos + len(p)] == p
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                row.doc_id,
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    assert collect_sorted_tuples(
        license_findings(spark, medium_dir).drop("labels", "score")
    ) == sorted(expected, key=repr)
