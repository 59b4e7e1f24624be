"""Token files compressed by Re-Pair grammars.

A file set is a Parquet folder with one row per block of whole documents, in
ascending key order. Re-Pair replaces frequent neighbouring id pairs by new symbols,
again and again, and the pairs may hold earlier new symbols. A block stores its
symbols, the pair behind each new symbol (``rules``) and how many ids each one stands
for (``expansion_lengths``), besides the symbol at which each document starts. So any
document can be decoded without the ones before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.llm.common import id_and_text, read_documents, running_offsets
from wayfarer.llm.tokenizing import load_tokenizer, tokenizer_file
from wayfarer.session import scratch_path

#: Ids in a block, give or take one document.
BLOCK_IDS = 1_000_000
#: A pair gets a rule if it occurs this often. A rule takes 12 bytes and saves up to 4 each time.
LEAST_COUNT = 4


def compress(ids: np.ndarray, end_id: int, least: int = LEAST_COUNT) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, rules (one pair per row) and the first new symbol, for one block.

    Ends when no pair occurs ``least`` times. No pair starts with a symbol that ends in
    ``end_id``, so documents never share a symbol.
    """
    first = int(ids.max(initial=end_id)) + 1
    symbols, rules, known = ids.astype(np.uint32), [np.empty((0, 2), np.uint32)], first
    ends = np.arange(first) == end_id  # by symbol
    live = ~ends[symbols]  # places whose pair may still be frequent; a pair that is not never becomes so
    live[-1:] = False
    while True:
        at = np.flatnonzero(live)
        left, right = symbols[at], symbols[at + 1]
        # Arrow numbers the different pairs with a hash table, which is quicker than sorting them.
        pairs = pa.array(left.astype(np.uint64) << np.uint64(32) | right).dictionary_encode()
        group, found = pairs.indices.to_numpy().astype(np.int64), pairs.dictionary.to_numpy()
        # A run of one repeated symbol overlaps with itself: count every second pair of the run.
        twins = np.flatnonzero(left == right)
        number = np.arange(len(twins))
        goes_on = np.diff(at[twins], prepend=-2) == 1
        overlaps = twins[(number - np.maximum.accumulate(np.where(goes_on, 0, number))) % 2 == 1]
        counts = np.bincount(group, minlength=len(found))
        np.subtract.at(counts, group[overlaps], 1)
        chosen = (counts >= least)[group]
        live[at] = chosen
        chosen[overlaps] = False
        at, group = at[chosen], group[chosen]
        if not len(at):
            return symbols, np.concatenate(rules), first
        # Where pairs overlap, the more frequent one wins; equal ones are ranked by a scrambled number.
        touching = np.flatnonzero(at[1:] == at[:-1] + 1)
        here, there = group[touching], group[touching + 1]
        lead = counts[here] - counts[there]
        lead = np.where(lead == 0, (here * 0x9E3779B1 & 0xFFFFFFFF) - (there * 0x9E3779B1 & 0xFFFFFFFF), lead)
        wins = np.ones(len(at), bool)
        wins[touching[lead <= 0]] = False
        wins[touching[lead >= 0] + 1] = False
        taken = np.bincount(group[wins], minlength=len(found)) >= least
        wins &= taken[group]
        at, names = at[wins], (known - 1 + np.cumsum(taken, dtype=np.uint32))[group[wins]]
        pairs = found[taken]
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        ends = np.append(ends, ends[rules[-1][:, 1]])
        known += len(pairs)
        symbols[at] = names
        live[at] = ~ends[names]
        before = at[at > 0] - 1
        live[before] = ~ends[symbols[before]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, live = symbols[keep], live[keep]
        live[-1:] = False


def spell(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids behind symbols: each pass replaces new symbols by their pairs."""
    while (new := symbols >= first).any():
        ends = np.cumsum(1 + new)
        longer = np.empty(ends[-1], np.uint32)
        longer[ends - 1] = symbols
        longer[ends[new] - 2], longer[ends[new] - 1] = rules[symbols[new] - first].T
        symbols = longer
    return symbols


class Grammar:
    """Expands symbols of one block back to ids."""

    def __init__(self, rules: np.ndarray, first: int):
        self.lengths = np.ones(first + len(rules), np.int64)
        while True:  # each pass settles the rules one level further up
            lengths = self.lengths[rules].sum(1)
            if (lengths == self.lengths[first:]).all():
                break
            self.lengths[first:] = lengths
        self.ids = np.concatenate([np.arange(first, dtype=np.uint32), spell(rules.ravel(), rules, first)])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[symbols] - (ends - lengths), lengths)
        return self.ids[shift + np.arange(len(shift))]


def _block(doc_ids: list, tokens: list[bytes], end_id: int) -> dict:
    symbols, rules, first = compress(np.frombuffer(b"".join(tokens), np.uint32), end_id)
    grammar = Grammar(rules, first)
    width = np.uint16 if first + len(rules) <= 1 << 16 else np.uint32
    # Where the running length of the symbols reaches a document's first id, its symbols start.
    n_tokens = np.array([len(t) // 4 for t in tokens], np.int64)
    starts = np.searchsorted(np.cumsum(grammar.lengths[symbols]), np.cumsum(n_tokens) - n_tokens, "right")
    return {"doc_ids": doc_ids, "n_tokens": n_tokens, "symbol_starts": starts, "first_new": first,
            "symbol_bytes": np.dtype(width).itemsize, "symbols": symbols.astype(width).tobytes(),
            "rules": rules.tobytes(), "expansion_lengths": grammar.lengths[first:].astype(np.uint32).tobytes()}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every text, end it with ``end_id`` and write the file set to ``path``.

    Shards are ranges of ascending keys; nulls come first and repeated keys stay
    together or in neighbouring shards. A null or empty text is just its end id.
    """
    rows = id_and_text(docs, id_col, text_col)
    key = rows.schema["doc_id"].dataType.simpleString()
    ordered = (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("shard", F.spark_partition_id()))
    schema = (f"shard int, tokens_before long, doc_ids array<{key}>, n_tokens array<long>, "
              "symbol_starts array<long>, first_new long, symbol_bytes int, symbols binary, rules binary, "
              "expansion_lengths binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path, keeps_blanks=True)
        end = np.array([end_id], np.uint32).tobytes()
        doc_ids, tokens, size, before, shard, kind = [], [], 0, 0, 0, None

        def block() -> pa.RecordBatch:
            columns = {"shard": shard, "tokens_before": before} | _block(doc_ids, tokens, end_id)
            types = [pa.int32(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], type_) for value, type_ in zip(columns.values(), types, strict=True)],
                list(columns))

        for batch in batches:
            kind = batch.column("doc_id").type
            for doc_id, text, at in zip(*(batch.column(c) for c in ("doc_id", "text", "shard")), strict=True):
                shard = at.as_py()
                doc_ids.append(doc_id.as_py())
                tokens.append(tokenizer.encode(text.as_py()) + end)
                size += len(tokens[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    doc_ids, tokens, size, before = [], [], 0, before + size
        if doc_ids:
            yield block()

    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a file set: doc_id, start, n_tokens and ids (unsigned 32-bit) of every document.

    ``start`` counts the ids of all documents before this one.
    """
    blocks = spark.read.parquet(path)
    key = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                symbols = np.frombuffer(row["symbols"], f"u{row['symbol_bytes']}")
                ids = Grammar(np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), row["first_new"]).expand(symbols)
                sizes = np.array(row["n_tokens"])
                ends = np.cumsum(sizes)
                count = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * count, pa.int32()), batch.column("doc_ids")[i].values,
                     pa.array(row["tokens_before"] + ends - sizes), pa.array(sizes),
                     pa.array([ids[e - s:e].tobytes() for s, e in zip(sizes, ends, strict=True)], pa.binary())],
                    ["shard", "doc_id", "in_shard", "n_tokens", "ids"])

    decoded = blocks.mapInArrow(decode, f"shard int, doc_id {key}, in_shard long, n_tokens long, ids binary")
    sizes = blocks.groupBy("shard").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens"))
    # One row per shard, so the list is as short as the list of files and safe to broadcast.
    offsets = running_offsets(sizes, ["shard"], "tokens", "shard_start").select("shard", "shard_start")
    return decoded.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("in_shard")).alias("start"), "n_tokens", "ids")


def read_some_ids(spark: SparkSession, path: str, keys: list, start: int = 0, stop: int | None = None) -> DataFrame:
    """Ids ``start`` to ``stop`` of the documents with these keys: doc_id and ids (unsigned 32-bit).

    Only their blocks are read, and of these only the symbols that the wanted ids lie in are
    spelled out. Repeated keys give a row for each document, unknown keys none.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType
    chosen = set(keys)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for row in batch.to_pylist():
                symbols = np.frombuffer(row["symbols"], f"u{row['symbol_bytes']}")
                rules, first = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), row["first_new"]
                longer = np.frombuffer(row["expansion_lengths"], np.uint32)
                starts = [*row["symbol_starts"], len(symbols)]
                for at in (i for i, key in enumerate(row["doc_ids"]) if key in chosen):
                    own = symbols[starts[at]:starts[at + 1]]
                    lengths = np.ones(len(own), np.int64)
                    lengths[own >= first] = longer[own[own >= first] - first]
                    ends, last = np.cumsum(lengths), row["n_tokens"][at] if stop is None else stop
                    wanted = (ends > start) & (ends - lengths < last)
                    before = int((ends - lengths)[wanted][:1].sum())  # ids before the first of these symbols
                    found.append(row["doc_ids"][at])
                    ids.append(spell(own[wanted].astype(np.uint32), rules, first)[max(0, start - before):last - before].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, batch.schema.field("doc_ids").type.value_type),
                                              pa.array(ids, pa.binary())], ["doc_id", "ids"])

    overlap = F.arrays_overlap("doc_ids", F.array(*map(F.lit, keys)).cast(kind))
    return blocks.where(overlap).mapInArrow(decode, f"doc_id {kind.elementType.simpleString()}, ids binary")


def store_documents(spark: SparkSession, data_dir: str, path: str | None = None, end_id: int = 2,
                    tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as compressed token files, read them back and list each with a checksum."""
    path = path or scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path,
                      tokenizer_path or tokenizer_file("byte_bpe_50k.json"), end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
