"""The Merkle manifest against a plain recursive one."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import manifest, sha256_states


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(nodes: list[str], at: int, value: str | None = None) -> tuple[str, list[str]]:
    """The top of the nodes, with ``value`` in place of node ``at``, and the siblings on its way."""
    nodes, siblings = [*nodes], []
    if value is not None:
        nodes[at] = value
    while len(nodes) > 1:
        run = at - at % 3
        siblings += [n for i, n in enumerate(nodes[run:run + 3], run) if i != at]
        nodes, at = [_sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], siblings


def _leaf(*values) -> str:
    return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _check(spark, rows: list[tuple]) -> None:
    """Rows are (doc_id, source, text, claimed text)."""
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, other string").select(
        "*", manifest.leaf_hash(F.col("doc_id"), F.col("text")).alias("leaf"),
        manifest.leaf_hash(F.col("doc_id"), F.col("other")).alias("claimed"), F.lit(1).alias("tree"), F.lit(2).alias("path"))
    found = {r.doc_id: r for r in manifest.verify_rows(table, height=2).collect()}  # blocks of nine nodes: several tiers
    assert len(found) == len(rows)
    by_source: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [_leaf(r[0], r[2]) for r in by_source[s]] for s in order}
    subroots = [_climb(leaves[s], 0)[0] for s in order]
    root = _climb(subroots, 0)[0]
    for n, source in enumerate(order):
        for i, (doc_id, _, text, other) in enumerate(by_source[source]):
            subroot, siblings = _climb(leaves[source], i, _leaf(doc_id, other))
            folded, more = _climb(subroots, n, subroot)
            assert tuple(found[doc_id])[1:] == (leaves[source][i], subroots[n], root, _sha(*siblings, *more), folded,
                                                text == other)


@pytest.mark.parametrize("sizes", [[1], [1, 1, 1, 1], [10, 1, 3, 85]])
def test_against_a_recursive_manifest(spark, sizes):
    names = [None, "é", "a", "Z"]
    rows = [(i * 7 % 1000, names[s], None if i % 11 == 3 else f"text\n{i % 5}", "" if i % 3 == 0 else f"text\n{i % 5}")
            for i, s in enumerate(s for s, size in enumerate(sizes) for _ in range(size))]
    _check(spark, rows)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, source string, leaf binary, claimed binary")
    assert manifest.verify_rows(none).count() == 0


def test_repeated_rows_keep_their_own_places(spark):
    rows = spark.createDataFrame([(1, "a")] * 3 + [(None, "a"), (None, None)], "doc_id long, source string").withColumn(
        "leaf", manifest.leaf_hash(F.col("doc_id")))
    found = manifest.verify_rows(rows, claimed="leaf").collect()
    assert len(found) == 5 and all(r.verified for r in found)


def test_resumed_states_give_the_usual_hashes():
    digests = np.random.default_rng(1).integers(0, 256, (5, 32)).astype(np.uint8)
    states = np.tile(sha256_states.START, (5, 1))
    for blocks in range(4):
        expected = [hashlib.sha256(d.tobytes().hex().encode() * blocks).digest() for d in digests]
        assert [d.tobytes() for d in sha256_states.finish(states, np.full(5, blocks))] == expected
        states = sha256_states.absorb(states, sha256_states.hex_text(digests))
