"""Pack tokenized documents into fixed training windows by best-fit decreasing.

A document longer than a window is first cut into full windows; only its rest needs
packing. Rests are dealt at random into groups of a fixed size, so every group packs
equally well and its cost does not grow with the corpus. Within a group the longest
rest goes first, each into the open window that it fills best; a segment tree over
remaining capacities finds that window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.llm.common import id_and_text, materialize, read_documents
from wayfarer.llm.tokenizing import load_tokenizer, tokenizer_file

#: Pieces packed together. Each group leaves about one window half full.
GROUP_PIECES = 4_000


class OpenWindows:
    """Windows by remaining capacity; ``take`` finds the tightest one that still fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.some = [0] * (2 * self.leaves)  # windows under each node
        self.at: dict[int, list[int]] = {}

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.some[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.at.setdefault(room, []).append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least ``length``."""
        some, node = self.some, length + self.leaves
        if not some[node]:
            while node > 1 and (node & 1 or not some[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if some[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.at[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the piece that opened its window, and its offset there."""
    opener, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    windows = OpenWindows(capacity)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        window, room = windows.take(length) or (piece, capacity)
        opener[piece], offset[piece] = window, capacity - room
        if room > length:
            windows.put(window, room - length)
    return opener, offset


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of at most ``capacity`` tokens each.

    ``pieces`` must be a stored table with a unique ``piece_id``; its other columns
    are carried along, and earlier ``sequence_id`` and ``offset`` columns replaced. A
    sequence is named by the piece that opened it. Empty input gives no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    full = pieces.where(F.col(length) >= capacity)
    rest = pieces.where(F.col(length) < capacity)
    groups = -(-rest.count() // GROUP_PIECES) or 1
    alone = full.withColumns({"sequence_id": F.col("piece_id"), "offset": F.lit(0).cast("long")})
    columns = alone.columns

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece_id", ignore_index=True)
        opener, offset = best_fit_decreasing(group[length].to_numpy(), capacity)
        return group.assign(sequence_id=group["piece_id"].to_numpy()[opener], offset=offset)[columns]

    packed = (rest.groupBy(F.pmod(F.xxhash64("piece_id"), F.lit(groups)))
              .applyInPandas(pack_group, alone.schema))
    return packed.unionByName(alone)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize texts, end each with ``end_id`` and cut them into pieces of up to ``capacity``.

    One row per piece: doc_id, start, length, doc_tokens and ids (little-endian
    unsigned 32-bit). A null or empty text is just its end id.
    """
    rows = id_and_text(docs, id_col, text_col)
    key = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path, keeps_blanks=False)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            row, start, length, total, ids = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                tokens = tokenizer.encode(text.as_py()) + end
                for at in range(0, len(tokens), 4 * capacity):
                    part = tokens[at:at + 4 * capacity]
                    row.append(i)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    total.append(len(tokens) // 4)
                    ids.append(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"])

    return rows.mapInArrow(cut, f"doc_id {key}, start long, length long, doc_tokens long, ids binary")


def pack_documents(spark: SparkSession, data_dir: str, capacity: int = 2048, end_id: int = 1,
                   tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into windows: where each piece of each document lies."""
    return pack_texts(read_documents(spark, data_dir), capacity, end_id, tokenizer_path)


def pack_texts(docs: DataFrame, capacity: int = 2048, end_id: int = 1,
               tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize and pack a table of documents, with a checksum of each piece's ids."""
    path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    pieces = tokenized_pieces(docs, path, end_id, capacity).select(
        F.monotonically_increasing_id().alias("piece_id"), "doc_id", "start", "length",
        F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    # Stored first: the texts are tokenized once, and piece ids stay as they are.
    return pack(materialize(pieces, "token-pieces"), capacity).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
