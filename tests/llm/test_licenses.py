"""License scans: plain phrases against a search word by word, and how detections overlap."""

from __future__ import annotations

import re

import pytest

from wayfarer.llm import license_rules, licenses

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
TEXTS = [None, "", " \n", "CC-BY cc by", "All Rights\x00reserved. all rights  reserved", "allrights reserved",
         "Éall rights reserved", "GNU Lesser General Public License v2.1", "© all rights reserved \x85 x",
         "Released under the MIT License.", "acc by", "word " * 5000 + "general\npublic/license", "cc by nc 4.0"]


def _plain(text: str) -> tuple:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
          if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    starts = [i for i, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in at}))


def test_phrases_against_a_plain_search(spark, tmp_path):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS * 2)]
    spark.createDataFrame(rows, "doc_id long, text string, label string").write.parquet(f"{tmp_path}/documents.parquet")
    found = licenses.label_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[1:6] == _plain(rows[row.doc_id][1] or "")
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize(("text", "labels"), [
    ("SPDX-License-Identifier: MIT-0", ["mit-0"]),
    ("Licensed under the Apache License, Version 2.0", ["apache-2.0"]),
    ("GNU Lesser General Public License v2.1", ["lgpl-2.1", "gpl"]),
    ("This is free and unencumbered software released into the public domain.", ["unlicense"]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc", "cc-by"]),
    ("MIT License or BSD license", ["mit", "bsd"]),
    ("She emitted a permit.", []),
])
def test_overlaps(text, labels):
    assert [d.label for d in licenses.detect(licenses.words_of(text.encode()))] == labels


def test_keywords_are_fixed_parts_of_their_patterns():
    for keyword, rules in licenses.rules_by_keyword().items():
        for rule in rules:
            fixed = rule.pattern.pattern.decode()
            for _ in range(3):  # optional parts may hold others
                fixed = re.sub(r"\(\?:[^()]*\)\?", " ", fixed)
            assert re.search(rf"(?<![a-z0-9]){keyword.decode()}(?![a-z0-9])", fixed), (keyword, rule)


def test_sections_hold_hundreds_of_rules():
    lines = [line for name in license_rules.SECTIONS for line in getattr(license_rules, name.upper()).strip().splitlines()]
    assert len(lines) > 200 and len(set(lines)) == len(lines)
