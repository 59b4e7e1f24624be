"""SimHash near-duplicates by a generalised pigeonhole search.

A text's fingerprint has a bit for each of 64 hash bits, set where most of its word
shingles set it. Texts whose fingerprints differ in few bits are near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.llm.common import id_and_text, materialize, read_documents
from wayfarer.llm.components import connected_components

SEED = 42


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, in ASCII lower case; shorter texts give one run."""
    from xxhash import xxh64_intdigest

    parts = text.encode().lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    if len(parts) > words:
        starts, ends = starts[:1 - words], ends[words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)],
                    np.uint64)


def simhash(text: str, words: int) -> int:
    """The 64-bit fingerprint; 0 for a text without words."""
    hashes = shingle_hashes(text, words)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # a very long text never needs more than 4 MB of bits
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the fingerprint as a signed 64-bit integer."""
    rows = id_and_text(docs, id_col, text_col)
    key = rows.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text.as_py(), words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return rows.mapInArrow(sign, f"doc_id {key}, fingerprint long")


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into equal parts, bits that vary together in the same part.

    What is left between parts is then as independent as can be, so that few
    fingerprints agree on a part by chance.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(spread, spread)
    left, groups = list(range(64)), []
    for k in range(parts):
        group = [left.pop(0)]
        while len(group) < 64 * (k + 1) // parts - 64 * k // parts:
            group.append(left.pop(int(np.argmax(alike[np.ix_(left, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The bits as a signed 64-bit integer."""
    return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])


def plan_search(sample: np.ndarray, count: int, distance: int) -> list[tuple[list[int], int]]:
    """Choose parts and a distance allowance for each, at the least expected work.

    If every allowance t of m parts were exceeded, two fingerprints would differ in at
    least sum(t + 1) bits. So allowances with sum(t + 1) = distance + 1 miss no pair; -1
    leaves a part out. For each part and allowance the sample tells how many pairs to
    expect within it, and dynamic programming shares the allowances out. ``count`` only
    affects the work, never the result.
    """
    count = max(count, 1)  # without any work to weigh, the costliest plan would look as good as the best
    best: tuple[float, list] = (np.inf, [])
    rolled = sample[np.roll(np.arange(len(sample)), 1)] if len(sample) else sample
    for parts in range(1, distance + 2):
        groups = group_bits(sample, parts)
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            differ = np.unpackbits((sample ^ rolled).view(np.uint8).reshape(-1, 8), axis=1,
                                   bitorder="little")[:, group].mean(axis=0)
            within = np.zeros(distance + 2)  # chance of exactly so many differing bits
            within[0] = 1
            for p in differ:
                within[1:] = within[1:] * (1 - p) + within[:-1] * p
                within[0] *= 1 - p
            step: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for allowed in range(-1, distance - used + 1):
                    probes = sum(comb(len(group), k) for k in range(allowed + 1))
                    pairs = count * count * within[:allowed + 1].sum()
                    total = cost + (count * (1 + probes) + 0.1 * pairs if allowed >= 0 else 0)
                    if total < step.get(used + allowed + 1, (np.inf,))[0]:
                        step[used + allowed + 1] = (total, [*chosen, (group, allowed)])
            plans = step
        if distance + 1 in plans and plans[distance + 1][0] < best[0]:
            best = plans[distance + 1]
    return [(group, allowed) for group, allowed in best[1] if allowed >= 0]


def close_pairs(points: DataFrame, distance: int, sample_rows: int = 10_000) -> DataFrame:
    """Links ``a, b`` between rows of (``name``, ``fingerprint``) that differ in at most ``distance`` bits.

    Fingerprints must be distinct. A sample of ``sample_rows`` of them only serves to
    choose how to search.
    """
    some = points.orderBy(F.xxhash64("fingerprint")).limit(sample_rows).select("fingerprint").collect()
    sample = np.array([r[0] for r in some] or [0], np.int64).view(np.uint64)
    index, probes = [], []
    for part, (bits, allowed) in enumerate(plan_search(sample, points.count(), distance)):
        value = F.col("fingerprint").bitwiseAND(F.lit(_mask(bits)))
        flips = [_mask(flip) for k in range(allowed + 1) for flip in combinations(bits, k)]
        index.append(F.struct(F.lit(part).alias("part"), value.alias("value")))
        probes += [F.struct(F.lit(part).alias("part"), value.bitwiseXOR(F.lit(flip)).alias("value")) for flip in flips]
    left = points.select(F.col("name").alias("a"), F.col("fingerprint").alias("fa"), F.inline(F.array(*probes)))
    right = points.select(F.col("name").alias("b"), F.col("fingerprint").alias("fb"), F.inline(F.array(*index)))
    near = (F.col("fa") < F.col("fb")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= distance)
    return (left.join(right, (left.part == right.part) & (left.value == right.value) & near)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    One row per input row: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest id of the group, which is the row's own if nothing is near it. Null and
    empty texts have fingerprint 0 and are linked like any other. Ids must be integers
    and not null; rows that repeat an id belong to all groups that its texts touch.
    Other columns are ignored.
    """
    signed = materialize(fingerprints(docs, words, id_col, text_col), "fingerprints")
    # Copies share a fingerprint: one row stands for them all in the search.
    points = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("name")), "distinct-fingerprints")
    groups = connected_components(close_pairs(points, distance))
    named = materialize(points.join(groups, points.name == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "name").alias("component_id")), "fingerprint-groups")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_documents(spark, data_dir))
