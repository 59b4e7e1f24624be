"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows are the leaves, in key order within their source. Every ``WIDTH`` neighbours are
hashed into a parent until one node per source is left, and the sources' nodes are joined
into the root in the same way. A parent keeps a copy of its hash state before each child.
To check a changed row, its path is folded: each parent's state resumes at the row's place
and takes only the replacement and the siblings to the right, never those to the left.

Nodes are grouped into blocks of neighbours, each small enough for one task, so a source
of any size is spread over the cluster. Only the blocks' top nodes go on to the next tier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wayfarer.llm.common import materialize, number_rows
from wayfarer.llm.sha256_states import START, absorb, finish, hex_text

#: Children of a node.
WIDTH = 3
#: Levels that a task climbs at once, so a block holds up to ``WIDTH ** LEVELS`` nodes.
LEVELS = 7

#: One step of a proof: the parent's state before this child, the other children, and two counts.
STEP = np.dtype([("state", "<u4", 8), ("others", "u1", (WIDTH - 1, 32)), ("slot", "u1"), ("children", "u1")])
_OTHERS = np.array([[j for j in range(WIDTH) if j != slot] for slot in range(WIDTH)])


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of the values: ``-`` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [column.cast("string") for column in columns]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256))


def climb(digests: np.ndarray, place: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the nodes of many blocks upwards, all at once.

    ``digests`` (n, 32) stand block after block, ``place`` counts from 0 within a block and
    ``levels`` says how far its block climbs. Returns the blocks' top nodes and each node's
    steps to the top, of which the first ``levels`` count.
    """
    steps = np.zeros((len(digests), levels.max(initial=0)), STEP)
    at = np.arange(len(digests))  # the present ancestor of every node
    for level in range(steps.shape[1]):
        going = levels > level
        first = ~going | (place % WIDTH == 0)
        parent = np.cumsum(first) - 1
        slot = np.where(going, place % WIDTH, 0)
        children = np.bincount(parent)
        nodes = np.zeros((len(children), WIDTH, 32), np.uint8)
        nodes[parent, slot] = digests
        states = np.empty((len(children), WIDTH + 1, 8), np.uint32)
        states[:, 0] = START
        for child in range(WIDTH):
            states[:, child + 1] = states[:, child]
            there = np.flatnonzero(children > child)
            states[there, child + 1] = absorb(states[there, child], hex_text(nodes[there, child]))
        record = steps[:, level]
        record["state"], record["slot"] = states[parent[at], slot[at]], slot[at]
        record["others"] = nodes[parent[at][:, None], _OTHERS[slot[at]]]
        record["children"] = children[parent[at]]
        digests = np.where(going[first, None], finish(states[:, -1], children), digests[first])
        at, place, levels = parent[at], place[first] // WIDTH, levels[first]
    return digests, steps


def fold(leaves: np.ndarray, paths: list[bytes]) -> np.ndarray:
    """The roots (n, 32) that the leaves lead to along their paths."""
    steps = np.frombuffer(b"".join(paths), STEP)
    counts = np.array([len(path) // STEP.itemsize for path in paths], np.int64)
    starts, digests = np.cumsum(counts) - counts, leaves.copy()
    for level in range(counts.max(initial=0)):
        rows = np.flatnonzero(counts > level)
        step = steps[starts[rows] + level]
        states = absorb(step["state"], hex_text(digests[rows]))
        for other in range(WIDTH - 1):
            right = np.flatnonzero((other >= step["slot"]) & (other < step["children"] - 1))
            states[right] = absorb(states[right], hex_text(step["others"][right, other]))
        digests[rows] = finish(states, step["children"])
    return digests


def siblings_hash(path: bytes) -> str:
    """SHA-256 of all siblings along a path, as text, from the leaf up and left to right."""
    steps = np.frombuffer(path, STEP)
    return sha256(steps["others"][np.arange(WIDTH - 1) < steps["children"][:, None] - 1].tobytes().hex().encode()).hexdigest()


def _digests(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def _blocks(table: pa.Table, height: int) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The nodes in order, where each block starts, and the ``place`` and ``levels`` that ``climb`` needs."""
    table = table.sort_by([("tree", "ascending"), ("place", "ascending")])
    tree, place, nodes = (table[c].to_numpy() for c in ("tree", "place", "nodes"))
    levels = np.zeros(len(table), np.int64)
    for level in range(height):
        levels += nodes > WIDTH ** level
    place = place % WIDTH ** height
    return table, np.flatnonzero((place == 0) | (np.diff(tree, prepend=-1) != 0)), place, levels


def _bucketed(nodes: DataFrame, block: Column, buckets: int) -> DataFrame:
    return nodes.withColumn("_bucket", F.pmod(F.xxhash64("tree", block), F.lit(buckets)))


def _tops(nodes: DataFrame, buckets: int, height: int) -> DataFrame:
    """The next tier: the top node of every block, as ``tree, place, nodes, digest``."""
    block = WIDTH ** height

    def tops(table: pa.Table) -> pa.Table:
        table, starts, place, levels = _blocks(table, height)
        digests, _ = climb(_digests(table["digest"]), place, levels)
        first = table.take(starts)
        return pa.table({"tree": first["tree"], "place": first["place"].to_numpy() // block,
                         "nodes": -(-first["nodes"].to_numpy() // block),
                         "digest": pa.array([d.tobytes() for d in digests], pa.binary())})

    narrow = nodes.select("tree", "place", "nodes", "digest")
    return _bucketed(narrow, F.expr(f"place div {block}"), buckets).groupBy("_bucket").applyInArrow(
        tops, "tree long, place long, nodes long, digest binary")


def _with_paths(nodes: DataFrame, above: DataFrame, buckets: int, height: int) -> DataFrame:
    """Add each node's path to the root and its ``subroot``, given those of the blocks' top nodes."""
    schema = nodes.withColumns({"subroot": F.lit(b""), "path": F.lit(b"")}).schema
    names, block = nodes.columns, WIDTH ** height

    def extend(table: pa.Table, tops: pa.Table) -> pa.Table:
        table, _, place, levels = _blocks(table, height)
        _, steps = climb(_digests(table["digest"]), place, levels)
        upper = {(t, p): (s, u) for t, p, s, u in zip(*(tops[c].to_pylist() for c in ("tree", "place", "subroot", "path")),
                                                      strict=True)}
        subroots, paths = [], []
        for tree, at, own, count in zip(table["tree"].to_pylist(), table["place"].to_pylist(), steps, levels, strict=True):
            subroot, rest = upper[tree, at // block]
            subroots.append(subroot)
            paths.append(own[:count].tobytes() + rest)
        return table.select(names).append_column("subroot", pa.array(subroots, pa.binary())).append_column(
            "path", pa.array(paths, pa.binary()))

    return (_bucketed(nodes, F.expr(f"place div {block}"), buckets).groupBy("_bucket")
            .cogroup(_bucketed(above, F.col("place"), buckets).groupBy("_bucket")).applyInArrow(extend, schema))


def _tiers(leaves: DataFrame, height: int) -> list[tuple[DataFrame, int]]:
    """The leaves and the block tops above them, tier by tier, until every tree has one node left."""
    tiers = []
    while True:
        rows, widest = leaves.agg(F.count(F.lit(1)), F.max("nodes")).first()
        tiers.append((leaves, max(1, rows // (2 * WIDTH ** height))))
        if not rows or widest == 1:
            return tiers
        leaves = materialize(_tops(*tiers[-1], height), "manifest-tier")


def _descend(tiers: list[tuple[DataFrame, int]], above: DataFrame, height: int) -> DataFrame:
    """Carry the paths from the trees' top nodes down to their leaves."""
    for depth, (nodes, buckets) in reversed(list(enumerate(tiers[:-1]))):
        above = _with_paths(nodes, above, buckets, height)
        if depth:
            above = materialize(above, "manifest-paths")
    return above


@dataclass(frozen=True)
class Manifest:
    """The root (None without rows) and the rows with their ``subroot`` and ``path``, a proof."""

    root: bytes | None
    proofs: DataFrame


def build_manifest(rows: DataFrame, leaf: str = "leaf", source: str = "source", key: str = "doc_id",
                   height: int = LEVELS) -> Manifest:
    """Hash all rows into one root and give each its proof.

    ``leaf`` names a column of 32-byte hashes. Null is a source of its own and comes first;
    repeated keys are ordered by their leaf, and repeated rows each keep their own place. All
    columns stay; ``subroot`` and ``path`` are replaced if the rows have them already.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "path")]
    # One struct holds the caller's columns, so none can clash with those of the tree.
    wrapped = rows.select(F.col(source).alias("_source"), F.col(key).alias("_key"), F.col(leaf).alias("digest"),
                          F.struct(*kept).alias("row"))
    ordered = number_rows(wrapped, ["_source", "_key", "digest"], "_number")
    sources = ordered.groupBy("_source").agg(F.min("_number").alias("tree"), F.count(F.lit(1)).alias("nodes"))
    sources = materialize(sources, "manifest-sources").withColumnRenamed("_source", "_same")
    leaves = materialize(
        ordered.join(sources, F.col("_source").eqNullSafe(F.col("_same")))
        .select("tree", (F.col("_number") - F.col("tree")).alias("place"), "nodes", "digest", "row"), "manifest-leaves")
    tiers = _tiers(leaves, height)
    # The sources' top nodes are the leaves of the last tree, in the order of the sources.
    subroots = tiers[-1][0].select(F.col("tree").alias("_tree"), "digest")
    count = subroots.count()
    last = _tiers(number_rows(subroots, ["_tree"], "place").select(
        F.lit(0).cast("long").alias("tree"), "place", F.lit(count).cast("long").alias("nodes"), "digest", "_tree"), height)
    root = last[-1][0].select("digest").first()
    top = last[-1][0].select("*", F.lit(b"").alias("subroot"), F.lit(b"").alias("path"))
    above = _descend(last, top, height).select(F.col("_tree").alias("tree"), F.lit(0).cast("long").alias("place"),
                                       F.col("digest").alias("subroot"), "path")
    above = materialize(above, "manifest-paths")
    if len(tiers) == 1:  # no source has more than one row
        proofs = leaves.join(above.drop("place"), "tree")
    else:
        proofs = _descend(tiers, above, height)
    return Manifest(bytes(root[0]) if root else None, proofs.select("row.*", "subroot", "path"))


def fold_rows(proofs: DataFrame, leaf: str, folded: str = "folded_root", proof: str = "proof_sha256") -> DataFrame:
    """Add the root that each row's ``leaf`` leads to along its path, and a hash of the siblings used."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            roots = fold(_digests(batch.column(leaf)), paths)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r.tobytes() for r in roots], pa.binary()), pa.array(map(siblings_hash, paths))],
                [*batch.schema.names, folded, proof])

    proofs = proofs.drop(folded, proof)
    return proofs.mapInArrow(walk, proofs.withColumns({folded: F.lit(b""), proof: F.lit("")}).schema)


def verify_rows(rows: DataFrame, claimed: str = "claimed", leaf: str = "leaf", source: str = "source",
                key: str = "doc_id", height: int = LEVELS) -> DataFrame:
    """Do the rows still belong to the dataset if their leaves are the ``claimed`` ones?

    Builds the manifest from ``leaf`` and folds every row's claimed leaf up to a root. One row
    per input row: the key, ``leaf, subroot, root, proof_sha256, folded_root`` in lower-case
    hex, and ``verified``: whether the folded root is the manifest's. An empty table gives an
    empty result.
    """
    manifest = build_manifest(rows.select(*dict.fromkeys((key, source, leaf, claimed))), leaf, source, key, height)
    root = F.lit(manifest.root)
    hexed = lambda column: F.lower(F.hex(column))
    return fold_rows(manifest.proofs, claimed).select(
        key, hexed(F.col(leaf)).alias("leaf"), hexed(F.col("subroot")).alias("subroot"), hexed(root).alias("root"),
        "proof_sha256", hexed(F.col("folded_root")).alias("folded_root"), (F.col("folded_root") == root).alias("verified"))
