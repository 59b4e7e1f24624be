"""The corpus operators against brute force and round trips, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wayfarer.llm import exact_dedup, fingerprints, mixing, packing, quality, repeated_bytes, repeated_passages
from wayfarer.llm import sharding, simhash, token_files
from wayfarer.llm.tokenizing import WordTokenizer, tokenizer_file


def _texts() -> list:
    """Invented documents: copies, near copies, shared passages, and odd rows."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeinorst", k=pick.randint(2, 9))) for _ in range(400)]
    said = [" ".join(pick.choices(words, k=pick.randint(5, 300))) for _ in range(30)]
    passage = " ".join(pick.choices(words, k=40))
    texts = [*said, said[3], said[3], said[5] + " end", f"{said[6]} {passage} {said[7]}", f"{passage} {said[8]}",
             f"{passage}\n{passage}", None, "", " \n\t", "one", "é" * 5000, "ab " * 3000, "İstanbul <|endoftext|>  don't"]
    return list(enumerate(texts))


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns whose names clash with the operators' own must do no harm.
    rows = [(i, t, "x", i, 0.5, True) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, chunk string, start long, score double, kept boolean")


def test_exact_duplicates(docs):
    by_text: dict = {}
    for i, text in TEXTS:
        by_text.setdefault(text or "", []).append(i)
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        group = by_text[TEXTS[row.doc_id][1] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))


def test_chunks_rebuild_the_text(docs):
    parts = docs.select("text", F.array_join(exact_dedup.cut_chunks(F.col("text"), 8, 32), "").alias("again"))
    assert parts.where("text != again").isEmpty()


def test_sharding_moves_only_into_the_new_shard(spark):
    rows = spark.range(2000).withColumnRenamed("id", "doc_id")
    dealt = sharding.shard_records(rows, {0: 1.0, 1: 3.0, 2: 0.0})
    grown = sharding.shard_records(dealt, {0: 1.0, 1: 3.0, 2: 0.0, 3: 2.0}, shard="grown")
    assert grown.where("shard != grown and grown != 3").isEmpty()
    counts = {r.shard: r["count"] for r in dealt.groupBy("shard").count().collect()}
    assert set(counts) == {0, 1} and counts[1] == pytest.approx(1500, abs=120)
    slots = sharding.number_slots(dealt).groupBy("shard").agg(F.countDistinct("slot").alias("n"), F.max("slot").alias("m"))
    assert {r.shard: (r.n, r.m) for r in slots.collect()} == {s: (n, n - 1) for s, n in counts.items()}


@pytest.mark.parametrize(("name", "keeps_blanks"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_remembered_words_give_the_library_s_ids(name, keeps_blanks):
    own = WordTokenizer(tokenizer_file(name), keeps_blanks)
    pick = random.Random(1)
    odd = ["".join(pick.choices([*"aBz \n\t.,'s12é́\x1c\x85İΣſ²_ñ", "<|endoftext|>", "'re", "  "], k=12))
           for _ in range(3000)]
    for text in [*odd, *(t or "" for _, t in TEXTS)]:
        expected = own.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), np.uint32).tolist() == expected


def test_packing_places_every_token_once(docs):
    rows = packing.pack_texts(docs, capacity=64).collect()
    windows, pieces = {}, {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    for placed in (*windows.values(), *([p[:2] for p in v] for v in pieces.values())):
        at = 0
        for start, length in sorted(placed):
            assert start == at
            at += length
    assert all(sum(n for _, n in placed) <= 64 for placed in windows.values())
    assert all(sum(p[1] for p in v) == v[0][2] for v in pieces.values()) and len(pieces) == len(TEXTS)


def test_best_fit_takes_the_tightest_window():
    opener, offset = packing.best_fit_decreasing(np.array([60, 50, 40, 36, 10]), 100)
    assert opener.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 60, 50, 86]


def test_token_files_round_trip(spark, docs, scratch):
    path = f"{scratch}/token-files"
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    own, start = WordTokenizer(tokenizer_file("byte_bpe_50k.json"), True), 0
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = [*own.tokenizer.encode(TEXTS[row.doc_id][1] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_single_documents_are_read_without_the_others(spark, docs, scratch):
    path = f"{scratch}/token-files-to-search"
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    whole = {r.doc_id: np.frombuffer(r.ids, np.uint32) for r in token_files.read_token_files(spark, path).collect()}
    keys = [0, 3, 36, 37, len(TEXTS) - 1, 10 ** 6]
    for start, stop in ((0, None), (2, 9), (5, 6), (0, 1), (40, 400)):
        found = token_files.read_some_ids(spark, path, keys, start, stop).collect()
        assert {r.doc_id for r in found} == set(keys[:-1])
        for r in found:
            assert np.frombuffer(r.ids, np.uint32).tolist() == whole[r.doc_id][start:stop].tolist()


def test_grammar_expands_to_the_same_ids():
    pick = np.random.default_rng(3)
    for ids in (np.full(1001, 7), pick.integers(0, 6, 5000), np.zeros(1), np.tile([4, 5, 6, 2], 300)):
        symbols, rules, first = token_files.compress(ids.astype(np.uint32), end_id=2)
        assert (token_files.Grammar(rules, first).expand(symbols) == ids).all()
    assert len(symbols) < 700


def test_pairs_get_rules_in_large_blocks_too():
    ids = np.random.default_rng(5).integers(3, 40_000, 200_000).astype(np.uint32)
    ids[::50] = 2
    for k in range(5):  # one passage, five times
        ids[k * 30_000 + 1:k * 30_000 + 41] = np.arange(50_000, 50_040)
    symbols, rules, first = token_files.compress(ids, end_id=2)
    grammar = token_files.Grammar(rules, first)
    assert (grammar.expand(symbols) == ids).all()
    assert not np.isin(np.arange(50_000, 50_040), symbols).any()
    starts = np.flatnonzero(ids == 2)[:-1] + 1
    assert np.isin(starts, np.cumsum(grammar.lengths[symbols])).all()  # no symbol spans two documents


@pytest.mark.parametrize("kind", ["words", "bytes"])
def test_repeats_against_brute_force(docs, kind):
    operator = {"words": repeated_passages.remove_repeated_passages, "bytes": repeated_bytes.remove_repeated_bytes}[kind]
    window = {"words": 13, "bytes": 100}[kind]
    rows, seen = {r.doc_id: r for r in operator(docs).collect()}, set()
    assert len(rows) == len(TEXTS)
    for i, text in TEXTS:
        data = (text or "").encode()
        units = [*data.split()] if kind == "words" else [data[j:j + 1] for j in range(len(data))]
        gone, own = [False] * len(units), set()
        for j in range(len(units) - window + 1):
            run = tuple(units[j:j + window])
            if run in seen or kind == "bytes" and run in own:
                gone[j:j + window] = [True] * window
            own.add(run)
        seen |= own
        kept = (b" " if kind == "words" else b"").join(u for u, g in zip(units, gone, strict=True) if not g)
        assert rows[i].n_removed == sum(gone)
        assert (rows[i].kept_text.encode() if kind == "words" else bytes(rows[i].kept)) == kept


def test_near_duplicates_against_brute_force(docs):
    prints = {i: simhash.simhash(t or "", 3) for i, t in TEXTS}
    group = {i: i for i in prints}
    for _ in prints:  # lower every group to the smallest one linked to it, until nothing moves
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = {r.doc_id: (r.component_id, r.fingerprint) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (group[i], f"{prints[i]:016x}") for i in prints}


def test_search_plans_miss_no_pair():
    sample = np.random.default_rng(1).integers(0, 2 ** 63, 500).astype(np.uint64)
    for count in (10 ** 3, 10 ** 6, 10 ** 10):
        plan = simhash.plan_search(sample, count, 3)
        assert sum(allowed + 1 for _, allowed in plan) == 4


def test_fingerprints_follow_edits(spark):
    text = next(t for _, t in TEXTS if t and len(t) > 1000)
    half = len(text) // 2
    rows = spark.createDataFrame([(text, text[:half] + " new " + text[half:], text[half:] + text[:half], "")],
                                 "a string, b string, c string, d string")
    for name in "abcd":
        rows = fingerprints.add_sketch(rows, name, f"s{name}")
    near = rows.select(*[fingerprints.likeness(F.col("sa"), F.col(f"s{n}")) for n in "abcd"]).first()
    assert near[0] == 1.0 and near[1] > 0.8 and near[1] > near[2] > near[3] == 0.0


def test_fingerprints_tell_short_texts_apart(spark):
    # Invented words: of six pairs of neighbours, the first three are shared.
    rows = [(" ".join(f"{w}{i}" for w in "abcdef"), " ".join(f"{w}{i}" for w in "abcdxy")) for i in range(300)]
    both = fingerprints.add_sketch(fingerprints.add_sketch(spark.createDataFrame(rows, "a string, b string"), "a", "sa"), "b", "sb")
    mean, spread, none = both.select(fingerprints.likeness(F.col("sa"), F.col("sb")).alias("near")).agg(
        F.avg("near"), F.stddev("near"), F.avg((F.col("near") == 0).cast("int"))).first()
    assert mean == pytest.approx(3 / 9 * 2 / 8, abs=0.01)  # both first picks of nine must be shared
    assert spread < 0.05 and none < 0.05


def test_quality_on_held_out_documents(spark, data_root):
    rows = quality.score_documents(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality is not null")
    hits = rows.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert hits > 0.97


def test_mixing_reaches_its_targets(spark):
    rows = [(i, f"{'red green' if i % 4 else 'blue grey'} word{i % 7}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = docs.where("doc_id < 120").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "b").otherwise("a").alias("domain"))
    mixed = mixing.mix(docs, labelled, {"a": 0.5, "b": 0.5})
    a, b = mixed.agg(F.sum(F.expr("tokens * rate * a")), F.sum(F.expr("tokens * rate * b"))).first()
    assert a == pytest.approx(b, rel=0.02) and mixed.where("rate < 0").isEmpty()
    assert mixing.mix(docs, labelled.limit(0), {"a": 1.0, "b": 1.0}).where("rate != 1").isEmpty()


@pytest.mark.parametrize("toxic", [0.001, 0.02, 0.12])
def test_pipeline_keeps_clean_text_however_rare_toxic_text_is(spark, scratch, toxic):
    # Invented texts: "vile" and "nasty" stand for toxic words.
    count, bad = 4000, round(4000 * toxic)
    docs = spark.range(count).select(F.col("id").alias("doc_id"), F.concat(
        F.when(F.col("id") < bad, "vile nasty").otherwise("kind words"), F.lit(" word"), F.col("id") % 7).alias("text"))
    folder = f"{scratch}/toxic-{toxic}"
    docs.select("doc_id", (F.col("doc_id") < bad).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.mix_to_weights(spark, docs, folder)
    clean, left = kept.agg(F.count_if(F.col("doc_id") >= bad), F.count_if(F.col("doc_id") < bad)).first()
    assert clean == count - bad
    assert left == pytest.approx(min(bad, 0.02 / 0.98 * clean), rel=0.25)


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (exact_dedup.exact_duplicates, simhash.near_duplicates, packing.pack_texts,
                     repeated_passages.remove_repeated_passages, repeated_bytes.remove_repeated_bytes):
        assert operator(none).count() == 0


def test_kept_hash_of_a_whole_text(docs):
    row = repeated_passages.remove_repeated_passages(docs.where("doc_id = 0")).first()
    assert hashlib.sha256(row.kept_text.encode()).hexdigest() == hashlib.sha256(TEXTS[0][1].encode()).hexdigest()
