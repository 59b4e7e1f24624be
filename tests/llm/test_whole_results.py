"""Whole results against brute force, on small invented rows with nulls, repeats and odd texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wayfarer.llm import components, fingerprints, mixing, simhash

# Invented texts; id 7 is repeated as a whole row, and id 3 comes with two texts.
ROWS = [(1, "one two three four five six seven eight"), (2, None), (3, "Short text"), (3, "short text, other words"),
        (5, ""), (7, "a b c d e f g h i j k l m n o p"), (7, "a b c d e f g h i j k l m n o p"), (9, "żółw \U0001F600 x y z"),
        (12, "one two three four five six seven nine"), (15, "word " * 300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, next_id string, fingerprint string")


def test_edited_texts_and_repeated_rows(docs):
    found = fingerprints.fingerprint_edits(docs).collect()
    assert len(found) == len(ROWS)
    ids = sorted({i for i, _ in ROWS}, reverse=True)
    smallest = {i: min(t or "" for j, t in ROWS if j == i) for i in ids}
    want = []
    for i, text in ROWS:
        text, after = text or "", smallest[ids[(ids.index(i) + 1) % len(ids)]]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == sorted(want)
    assert len({r.fingerprint for r in found if r.doc_id == 7}) == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_edits_of_no_and_of_one_document(docs):
    assert fingerprints.fingerprint_edits(docs.limit(0)).count() == 0
    only = fingerprints.fingerprint_edits(docs.where("doc_id = 1")).first()
    assert only.near_next == 1.0


def test_simhash_values(docs):
    def fingerprint(text: str) -> str:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    found = simhash.near_duplicates(docs).select("doc_id", "fingerprint").distinct().collect()
    assert {tuple(r) for r in found} == {(i, fingerprint(t)) for i, t in ROWS}


def test_components_of_a_star_and_a_chain(spark):
    links = [(0, i) for i in range(1, 500)] + [(i, i + 1) for i in range(1000, 1040)] + [(7, 7), (3, 0)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(500)} | {i: 1000 for i in range(1000, 1041)}


def _overlapping(spark, overlap: float):
    """Posteriors of three domains, the last one rare, each blurred towards a shared mixture."""
    pick = np.random.default_rng(5)
    domain = pick.choice(3, 3000, p=[0.7, 0.27, 0.03])
    clear = pick.dirichlet([0.3] * 3, 3000) * 0.3 + np.eye(3)[domain] * 0.7
    p = overlap * np.array([0.5, 0.3, 0.2]) + (1 - overlap) * clear
    rows = [(i, int(t), *map(float, q)) for i, (t, q) in enumerate(zip(pick.integers(1, 2000, 3000), p, strict=True))]
    return spark.createDataFrame(rows, "doc_id long, tokens long, p0 double, p1 double, p2 double").coalesce(4).cache()


@pytest.mark.parametrize("overlap", [0.0, 0.5, 0.8])
def test_mixing_of_overlapping_domains(spark, overlap):
    scored = _overlapping(spark, overlap)
    weights = {"a": 0.45, "b": 0.34, "c": 0.21}
    rated = mixing.fit_rates(scored, weights, max_steps=50)
    totals = np.array(rated.agg(*[F.sum(F.expr(f"tokens * rate * p{k}")) for k in range(3)]).first())
    assert totals / totals.sum() == pytest.approx(list(weights.values()), rel=0.01)
    assert rated.where("rate < 0").isEmpty()


def test_mixing_beyond_reach_comes_close(spark):
    """No rates give a share of 0.98 when every document is at least 0.4 of other domains."""
    rated = mixing.fit_rates(_overlapping(spark, 0.8), {"a": 0.98, "b": 0.01, "c": 0.01}, max_steps=50)
    totals = np.array(rated.agg(*[F.sum(F.expr(f"tokens * rate * p{k}")) for k in range(3)]).first())
    assert totals[0] / totals.sum() > 0.58 and rated.where("rate < 0").isEmpty()
