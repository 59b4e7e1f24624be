"""Remove byte strings that the corpus already holds, at any offset.

Texts are sampled at a difference cover: for any two places some shift up to 56 puts both
on sampled places. So of two equal strings of 100 bytes, both hold a sampled string of 44
bytes at the same offset. Equal sampled strings get equal names, and only strings around
names that repeat are compared in full.

Those stretches of text travel as they are, which takes far less room than a hash for every
offset. The smallest hash of 16 bytes in a string decides where it is compared, so equal
strings meet, and neighbouring ones mostly travel together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.llm import repeats
from wayfarer.llm.common import id_and_text, materialize, read_documents
from wayfarer.llm.repeats import Units, pack, unpack, window_names

WINDOW = 100
#: Every number below the period is the difference of two of these, modulo the period.
PERIOD, COVER = 57, (0, 1, 3, 13, 32, 36, 43, 52)


#: Bytes whose hash decides where a string is compared, and strings that travel together at most.
MARK, TOGETHER = 16, 56


def _spread_bits(data: np.ndarray) -> np.ndarray:
    """Bytes as 64-bit symbols."""
    return (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)


def byte_symbols(text: str) -> np.ndarray:
    return _spread_bits(np.frombuffer(text.encode(), np.uint8))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


class Stretches:
    """The strings of a group that may repeat, in stretches of neighbours that are compared in one place.

    ``start`` and ``count`` give the first string of each stretch and how many there are;
    equal stretches of a group are listed once, for the earliest text.
    """

    def __init__(self, group: repeats._Group, hits: np.ndarray, window: int, groups: int):
        self.at = group.windows(hits)
        self.names = window_names(group.symbols, window)[self.at] if len(self.at) else group.symbols[:0]
        if not len(self.at):
            self.start = self.count = self.bucket = np.zeros(0, np.int64)
            return
        marks = lowest(window_names(group.symbols, MARK), window - MARK + 1)[self.at]
        index = np.arange(len(self.at))
        breaks = (np.diff(self.at, prepend=-2) != 1) | (np.diff(marks, prepend=~marks[:1]) != 0)
        since = index - np.maximum.accumulate(np.where(breaks, index, 0))
        first = np.flatnonzero(since % TOGETHER == 0)
        count = np.diff(first, append=len(index))
        # The first and the last string overlap, so together they name the whole stretch.
        whole = self.names[first] + self.names[first + count - 1] * np.uint64(0x9E3779B97F4A7C15) + count.astype(np.uint64)
        once = np.sort(np.unique(whole, return_index=True)[1])
        self.first, self.count = first[once], count[once]
        self.start, self.bucket = self.at[self.first], (marks[self.first] % np.uint64(groups)).astype(np.int64)


def _shared(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places whose name may stand elsewhere too; where among them each name stands first; and which name they have.

    Most names are alone in their slot of a large table, which is quicker to see than to number them all.
    """
    slot = (names >> np.uint64(63 - len(names).bit_length())).astype(np.int64)
    places = np.flatnonzero(np.bincount(slot)[slot] > 1) if len(names) else slot
    which = pa.array(names[places]).dictionary_encode().indices.to_numpy()  # numbered as they come
    return places, np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1)), which


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``count`` of them, one range after the other."""
    return np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _earlier_strings(docs: DataFrame, hits: DataFrame, units: Units, groups: int) -> DataFrame:
    """For each group and bucket, a bit for every string that it sent: whether an earlier text has it too."""
    window = units.window

    def send(key: tuple[pa.Scalar], texts: pa.Table, found: pa.Table) -> pa.Table:
        group = repeats._Group(texts, units)
        sent = Stretches(group, repeats._unpack_all(found.column("names"))[0], window, groups)
        data = np.frombuffer("".join(group.docs.column("text").to_pylist()).encode(), np.uint8)
        doc = group.docs.column("doc_id").to_numpy().astype(np.int64)
        return repeats._table(
            [(key[0].as_py(), b, data[_ranges(sent.start[at], sent.count[at] + window - 1)].tobytes(),
              sent.count[at].astype(np.uint8).tobytes(), pack(doc[group.text[sent.start[at]]])) for b, at in repeats._slices(sent.bucket)],
            ["part", "bucket", "data", "counts", "docs"], [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()])

    def compare(sent: pa.Table) -> pa.Table:
        counts = [np.frombuffer(c, np.uint8).astype(np.int64) for c in sent.column("counts").to_pylist()]
        count = np.concatenate([np.zeros(0, np.int64), *counts])
        length = count + window - 1
        names = window_names(_spread_bits(np.frombuffer(b"".join(sent.column("data").to_pylist()), np.uint8)), window)
        doc = np.concatenate([unpack(d) for d in sent.column("docs").to_pylist()]).view(np.int64)
        order = np.argsort(doc, kind="stable")  # so a name stands first where its earliest text is
        names = names[_ranges((np.cumsum(length) - length)[order], count[order])]
        places, first, which = _shared(names)
        doc = np.repeat(doc[order], count[order])[places]
        later = np.zeros(len(names), bool)
        later[_ranges((np.cumsum(count) - count)[order], count[order])[places]] = doc > doc[first][which]
        ends = np.cumsum([c.sum() for c in counts])
        return pa.table({"part": sent.column("part"), "bucket": sent.column("bucket"),
                         "later": pa.array([np.packbits(bits).tobytes() for bits in np.split(later, ends[:-1])], pa.binary())})

    sent = docs.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(
        send, "part long, bucket long, data binary, counts binary, docs binary")
    return materialize(sent.groupBy("bucket").applyInArrow(compare, "part long, bucket long, later binary"), "earlier-strings")


def sampled(offset: np.ndarray) -> np.ndarray:
    return np.isin(np.arange(PERIOD), COVER)[offset % PERIOD]


def _cut(text: str, repeated: np.ndarray) -> tuple[int, int, int, bytes]:
    data = np.frombuffer(text.encode(), np.uint8)
    runs = np.diff(repeated, prepend=False) & repeated
    return len(data), int(repeated.sum()), int(runs.sum()), data[~repeated].tobytes()


def _without_repeats(docs: DataFrame, units: Units) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every text."""
    docs, groups = repeats.deal_texts(docs)
    hits, window = repeats._repeated_anchors(docs, units, groups), units.window
    earlier = _earlier_strings(docs, hits, units, groups)
    answers = hits.select("part", "names", F.lit(-1).cast("long").alias("bucket"), F.lit(None).cast("binary").alias("later")) \
        .unionByName(earlier.select("part", F.lit(None).cast("binary").alias("names"), "bucket", "later"))

    def finish(texts: pa.Table, found: pa.Table) -> pa.Table:
        group = repeats._Group(texts, units)
        bits = {b: later for b, later in zip(found["bucket"].to_pylist(), found["later"].to_pylist(), strict=True) if b >= 0}
        known = repeats._unpack_all(found.filter(pa.compute.is_valid(found["names"])).column("names"))[0]
        sent = Stretches(group, known, window, groups)
        covered = sent.at
        if len(covered):
            outside = np.zeros(len(covered), bool)
            for bucket, at in repeats._slices(sent.bucket):
                strings = _ranges(sent.first[at], sent.count[at])
                outside[strings[np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=len(strings)) > 0]] = True
            places, first, which = _shared(sent.names)
            known = np.bincount(which, outside[places], len(first)) > 0  # a stretch was sent for its earliest text only
            outside[places] = known[which] | (np.arange(len(which)) > first[which])
            covered = covered[outside]
        gone = np.split(repeats._spread(covered, 0, window - 1, len(group.text)), np.cumsum(group.sizes)[:-1])
        rows = [_cut(text.as_py(), marks) for text, marks in zip(group.docs.column("text"), gone, strict=False)]
        done = repeats._table(rows, ["n_bytes", "n_removed", "n_spans", "kept"], [pa.int64(), pa.int64(), pa.int64(), pa.binary()])
        return done.add_column(0, "doc_id", group.docs.column("doc_id"))

    return docs.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove every byte in a string of ``window`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or sooner in the same one; strings may
    overlap and are judged on the input. One row per input row: doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs) and kept, the remaining bytes, which may end in half a
    character. A null text is empty. Ids must be unique integers and not null. Other columns are
    ignored.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD}")
    units = Units(byte_symbols, window, window - PERIOD + 1, indexed=sampled, rolling=False, within=True)
    return _without_repeats(id_and_text(docs, id_col, text_col), units)


def deduplicate_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that stand earlier in the corpus."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
