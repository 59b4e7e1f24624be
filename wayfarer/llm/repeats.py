"""Find windows of a text that also occur earlier in the corpus, exactly and at any offset.

Both dedup operators work alike. Short blocks of each text serve as anchors, chosen so
that any repeated window holds an anchor that repeats as well. Only windows around
repeated anchors are then compared by name, and a window is covered if its name also
stands in an earlier document, or earlier in the same one. Runs of covered windows are
the maximal exact repeats.

Texts are dealt into groups of a few megabytes. A group sends each of its names once,
packed with others, to the task that compares that share of all names, and gets back
those that matter to it. So a passage in every third text costs one entry per group,
and no name is a row of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wayfarer.llm.common import materialize

#: Bytes of text in a group, about; small corpora still have ``LEAST_GROUPS``.
GROUP_BYTES, LEAST_GROUPS = 1 << 22, 512
#: Bytes sent of an anchor's name. A chance match only costs a comparison.
ANCHOR_BYTES = 5
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def window_names(symbols: np.ndarray, width: int, which: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` symbols, by doubling run lengths."""
    count = len(symbols) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    factor, done, size, left = _MULTIPLIERS[which], 0, 1, width
    runs, total = symbols, np.zeros(count, np.uint64)
    while left:
        if left & 1:
            total += runs[done:done + count] * np.uint64(pow(factor, done, 1 << 64))
            done += size
        left >>= 1
        if left:
            runs = runs[:-size] + runs[size:] * np.uint64(pow(factor, size, 1 << 64))
            size *= 2
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ total >> np.uint64(32)


@dataclass(frozen=True)
class Units:
    """How a text is read: its symbols, the window that counts as a repeat, and the anchors.

    ``indexed`` tells from offsets in a text which blocks others are looked up in. With
    ``rolling`` the blocks at all offsets are looked up, else only the indexed ones.
    ``within`` also counts windows that stand earlier in the same text.
    """

    symbols: Callable[[str], np.ndarray]
    window: int
    block: int
    indexed: Callable[[np.ndarray], np.ndarray]
    rolling: bool
    within: bool


def pack(values: np.ndarray, size: int = 8) -> bytes:
    """The low ``size`` bytes of each number, byte by byte, so that slowly changing ones compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def unpack(planes: bytes, size: int = 8) -> np.ndarray:
    values = np.zeros((len(planes) // size, 8), np.uint8)
    values[:, :size] = np.frombuffer(planes, np.uint8).reshape(size, -1).T
    return values.view(np.uint64).ravel()


def _unpack_all(column: pa.ChunkedArray, size: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed ones, and the row that each comes from."""
    parts = [unpack(value.as_py(), size) for value in column]
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return np.concatenate([np.zeros(0, np.uint64), *parts]), rows


def _spread(at: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie from ``before`` places before to ``after`` places after one in ``at``."""
    edges = (np.bincount(np.clip(at - before, 0, size), minlength=size + 1)
             - np.bincount(np.clip(at + after + 1, 0, size), minlength=size + 1))
    return np.cumsum(edges[:-1]) > 0


def _slices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the places that hold it, in order."""
    order = np.argsort(keys, kind="stable")
    edges = [*np.flatnonzero(np.diff(keys[order], prepend=-1)).tolist(), len(order)]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        yield int(keys[order[start]]), order[start:end]


class _Group:
    """The symbols of a group of texts in one row, in ascending order of document."""

    def __init__(self, docs: pa.Table, units: Units):
        self.docs, self.units = docs.sort_by("doc_id"), units
        parts = [units.symbols(text.as_py()) for text in self.docs.column("text")]
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.symbols = np.concatenate([np.zeros(0, np.uint64), *parts])
        self.text = np.repeat(np.arange(len(parts)), self.sizes)
        self.offset = np.arange(len(self.text)) - (np.cumsum(self.sizes) - self.sizes)[self.text]
        self.left = self.sizes[self.text] - self.offset

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places, names and whether they are indexed."""
        indexed = self.units.indexed(self.offset)
        at = np.flatnonzero((self.left >= self.units.block) & (indexed | self.units.rolling))
        return at, window_names(self.symbols, self.units.block)[at] if len(at) else self.symbols[:0], indexed[at]

    def windows(self, hits: np.ndarray) -> np.ndarray:
        """Starts of the windows that hold an anchor in ``hits``."""
        at, names, _ = self.anchors()
        at = at[np.isin(names & _ANCHOR, hits)]
        units = self.units
        return np.flatnonzero(_spread(at, units.window - units.block, 0, len(self.text)) & (self.left >= units.window))


_ANCHOR = np.uint64((1 << 8 * ANCHOR_BYTES) - 1)
_FOUND = "part long, names binary, outside boolean"


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    columns = [*zip(*rows, strict=True)] or [[] for _ in names]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _found(parts: pa.ChunkedArray, rows: np.ndarray, names: np.ndarray, outside: bool) -> pa.Table:
    """Return names to the groups that sent them."""
    return _table([(parts[row].as_py(), pack(names[at]), outside) for row, at in _slices(rows)],
                  ["part", "names", "outside"], [pa.int64(), pa.binary(), pa.bool_()])


def _repeated_anchors(docs: DataFrame, units: Units, groups: int) -> DataFrame:
    """For each group its anchors that are indexed somewhere and occur more than once."""

    def send(key: tuple[pa.Scalar], texts: pa.Table) -> pa.Table:
        _, names, indexed = _Group(texts, units).anchors()
        names, which, count = np.unique(names, return_inverse=True, return_counts=True)
        indexed = np.bincount(which[indexed], minlength=len(names)) > 0
        bucket = (names >> np.uint64(8 * ANCHOR_BYTES)).astype(np.int64) % groups
        return _table([(key[0].as_py(), b, pack(names[at], ANCHOR_BYTES), np.packbits(indexed[at]).tobytes(),
                        np.packbits(count[at] > 1).tobytes()) for b, at in _slices(bucket)],
                      ["part", "bucket", "names", "indexed", "repeated"],
                      [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()])

    def compare(sent: pa.Table) -> pa.Table:
        names, rows = _unpack_all(sent.column("names"), ANCHOR_BYTES)
        sizes = np.bincount(rows, minlength=len(sent)).tolist()
        indexed, repeated = (np.concatenate([
            np.unpackbits(np.frombuffer(bits.as_py(), np.uint8), count=size)
            for bits, size in zip(sent.column(c), sizes, strict=True)]) for c in ("indexed", "repeated"))
        _, which, count = np.unique(names, return_inverse=True, return_counts=True)
        hit = (np.bincount(which, indexed) > 0) & ((count > 1) | (np.bincount(which, repeated) > 0))
        return _found(sent.column("part"), rows[hit[which]], names[hit[which]], outside=False)

    sent = docs.groupBy("part").applyInArrow(
        send, "part long, bucket long, names binary, indexed binary, repeated binary")
    return materialize(sent.groupBy("bucket").applyInArrow(compare, _FOUND), "repeated-anchors")


def _earlier_windows(docs: DataFrame, hits: DataFrame, units: Units, groups: int) -> DataFrame:
    """For each group its windows that also occur in another group's earlier document."""

    def send(key: tuple[pa.Scalar], texts: pa.Table, found: pa.Table) -> pa.Table:
        group = _Group(texts, units)
        at = group.windows(_unpack_all(found.column("names"))[0])
        if not len(at):
            return _table([], ["part", "bucket", "names", "first"], [pa.int64(), pa.int64(), pa.binary(), pa.binary()])
        named = window_names(group.symbols, units.window)[at]
        first = np.sort(np.unique(named, return_index=True)[1])  # in text order, document ids pack to almost nothing
        names = named[first]
        doc = group.docs.column("doc_id").to_numpy()[group.text[at[first]]].astype(np.int64)
        # Names meet only within a bucket, so the second hash makes them longer than 64 bits.
        bucket = (window_names(group.symbols, units.window, 1)[at[first]] % np.uint64(groups)).astype(np.int64)
        return _table([(key[0].as_py(), b, pack(names[rows]), pack(doc[rows])) for b, rows in _slices(bucket)],
                      ["part", "bucket", "names", "first"], [pa.int64(), pa.int64(), pa.binary(), pa.binary()])

    def compare(sent: pa.Table) -> pa.Table:
        names, rows = _unpack_all(sent.column("names"))
        doc = _unpack_all(sent.column("first"))[0].view(np.int64)
        order = np.lexsort((doc, names))
        head = np.maximum.accumulate(np.where(np.diff(names[order], prepend=~names[order[:1]]) != 0,
                                              np.arange(len(order)), 0))
        later = order[doc[order] > doc[order[head]]]
        return _found(sent.column("part"), rows[later], names[later], outside=True)

    sent = docs.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(
        send, "part long, bucket long, names binary, first binary")
    return materialize(sent.groupBy("bucket").applyInArrow(compare, _FOUND), "earlier-windows")


def deal_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Give every text its group in ``part``; also returns the number of groups."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(LEAST_GROUPS, size // GROUP_BYTES)
    return docs.select(F.col("doc_id").cast("long"), "text",
                       F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("long").alias("part")), groups


def cut_repeats(docs: DataFrame, units: Units, cut: Callable[[str, np.ndarray], tuple], columns: pa.Schema,
                ddl: str) -> DataFrame:
    """``doc_id`` and ``cut(text, repeated)`` for every text; ``repeated`` marks symbols in a covered window.

    ``docs`` has unique integers ``doc_id`` and ``text`` without nulls. ``columns`` and ``ddl``
    both describe what ``cut`` returns.
    """
    docs, groups = deal_texts(docs)
    hits = _repeated_anchors(docs, units, groups)
    earlier = _earlier_windows(docs, hits, units, groups)

    def finish(texts: pa.Table, found: pa.Table) -> pa.Table:
        group = _Group(texts, units)
        outside = found.column("outside").to_numpy().astype(bool)
        at = group.windows(_unpack_all(found.filter(pa.array(~outside)).column("names"))[0])
        covered = at
        if len(at):
            names = window_names(group.symbols, units.window)[at]
            _, first, which = np.unique(names, return_index=True, return_inverse=True)
            first = first[which]
            again = at > at[first] if units.within else group.text[at] > group.text[at[first]]
            covered = at[again | np.isin(names, _unpack_all(found.filter(pa.array(outside)).column("names"))[0])]
        gone = np.split(_spread(covered, 0, units.window - 1, len(group.text)), np.cumsum(group.sizes)[:-1])
        rows = [cut(text.as_py(), marks) for text, marks in zip(group.docs.column("text"), gone, strict=False)]
        done = _table(rows, columns.names, columns.types)
        return done.add_column(0, "doc_id", group.docs.column("doc_id"))

    found = hits.unionByName(earlier)
    return docs.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(finish, f"doc_id long, {ddl}")
