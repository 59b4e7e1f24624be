"""Order MinHash fingerprints: how alike two texts are, down to the order of their words.

Every pair of neighbouring words is a k-mer, numbered by its occurrence so that
repeats count. A fingerprint has ``SIGNATURES`` values. Each one has its own random order
of all k-mers and picks the first ``2``; they are put back in text order and hashed
together. An order begins with the k-mers of its own slice of the hash range, and the
others follow by a hash of their own. So a long text, which fills every slice, needs no
further hashes, and a short one is still compared in independent orders. A value agrees between two texts only if both
hold the same k-mers in the same order, so moved or rewritten passages lower the share
of equal values, as they raise the edit distance.

Everything is a column expression on arrays; no row is expanded and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wayfarer.llm.common import id_and_text, materialize, read_documents

SIGNATURES = 64
#: The top bits of a hash name its slice, one for each fingerprint value.
_SLICE_BITS = SIGNATURES.bit_length() - 1
#: The low bits of a packed value hold the word's place in the text, the high bits a hash.
_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.bitwiseAND(F.lit(_PLACE)))


def _hash_part(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_BITS)


def _powers(size: Column) -> Column:
    """Powers of two up to ``size``, largest first: the steps of a binary search."""
    top = F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")
    return F.transform(F.sequence(top, F.lit(0), F.lit(-1)), lambda e: F.pow(F.lit(2), e).cast("int"))


def add_sketch(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as an array of 32-bit numbers.

    A text without words has all zeros. Long unbroken runs count as words of 16
    characters. Beyond 16 million words, places repeat, which can only disturb the order
    of k-mers that far apart.
    """
    words, kmers, unique = f"_{out}_words", f"_{out}_kmers", f"_{out}_unique"
    powers = f"_{out}_powers"
    rows = rows.withColumn(words, F.regexp_extract_all(F.col(text), F.lit(r"\S{1,16}"), F.lit(0)))
    pairs = F.transform(F.col(words), lambda w, i: _packed(F.xxhash64(w, F.get(F.col(words), i + 1)), i.cast("long")))
    rows = rows.withColumn(kmers, F.sort_array(pairs)).withColumn(powers, _powers(F.size(words)))

    def same(a: Column, b: Column) -> Column:
        return _hash_part(a) == _hash_part(b)

    def numbered(kmer: Column, i: Column) -> Column:
        """Sorting put equal k-mers side by side; the distance to the first one is the occurrence."""
        first = F.aggregate(F.col(powers), i, lambda at, step: F.when(
            (at >= step) & same(F.get(F.col(kmers), at - step), kmer), at - step).otherwise(at))
        repeated = (i > 0) & same(F.get(F.col(kmers), i - 1), kmer)
        return _packed(F.xxhash64(_hash_part(kmer), F.when(repeated, i - first).otherwise(F.lit(0))), kmer)

    rows = rows.withColumn(unique, F.sort_array(F.transform(F.col(kmers), numbered)))
    size = F.size(unique)

    def own(kmer: Column, k: Column) -> Column:
        return F.shiftright(kmer, 64 - _SLICE_BITS) + SIGNATURES // 2 == k

    def rehashed(k: Column) -> Column:
        """All k-mers in the order of value ``k``: negative numbers for those of its own slice."""
        return F.sort_array(F.transform(F.col(unique), lambda kmer: _packed(F.when(
            own(kmer, k), F.xxhash64(_hash_part(kmer), k).bitwiseOR(F.lit(-2 ** 63))).otherwise(
            F.xxhash64(_hash_part(kmer), k).bitwiseAND(F.lit(2 ** 63 - 1))), kmer)))

    def signature(k: Column) -> Column:
        start = (k.cast("long") - SIGNATURES // 2) * (2 ** 64 // SIGNATURES)
        below = F.aggregate(F.col(powers), F.lit(0), lambda at, step: F.when(
            (at + step <= size) & (F.get(F.col(unique), at + step - 1) < start), at + step).otherwise(at))
        first = F.transform(F.array(below), lambda at: F.when(
            own(F.get(F.col(unique), at + 1), k), F.slice(F.col(unique), at + 1, 2)).otherwise(rehashed(k)))
        return F.transform(first, lambda kmers: _ordered(
            F.get(kmers, F.lit(0)), F.get(kmers, F.least(F.lit(1), size - 1))))[0]

    def _ordered(a: Column, b: Column) -> Column:
        forward = a.bitwiseAND(F.lit(_PLACE)) <= b.bitwiseAND(F.lit(_PLACE))
        return F.when(forward, F.xxhash64(_hash_part(a), _hash_part(b))).otherwise(
            F.xxhash64(_hash_part(b), _hash_part(a)))

    numbers = F.sequence(F.lit(0), F.lit(SIGNATURES - 1))
    sketch = F.when(size > 0, F.transform(numbers, lambda k: F.shiftright(signature(k), 32).cast("int"))).otherwise(
        F.array_repeat(F.lit(0), SIGNATURES))
    return rows.withColumn(out, sketch).drop(words, kmers, unique, powers)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal fingerprint values, 0 to 1."""
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda n, e: n + e) / F.lit(float(SIGNATURES))


def as_text(sketch: Column) -> Column:
    return F.lower(F.array_join(F.transform(sketch, lambda v: F.lpad(F.hex(v.cast("long").bitwiseAND(
        F.lit(0xFFFFFFFF))), 8, "0")), ""))


def next_ids(rows: DataFrame) -> DataFrame:
    """Add ``next_id``: the next smaller ``doc_id``, and the largest one after the smallest.

    Ids are sorted in ranges; only the largest id of each range crosses to the next.
    """
    placed = materialize(rows.repartitionByRange("doc_id").withColumn("_range", F.spark_partition_id()), "ordered-ids")
    tops = placed.groupBy("_range").agg(F.max("doc_id").alias("top"))
    ring = Window.orderBy("_range")
    before = tops.select("_range", F.coalesce(
        F.lag("top").over(ring), F.max("top").over(ring.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before"))
    inside = Window.partitionBy("_range").orderBy("doc_id")
    return (placed.withColumn("next_id", F.lag("doc_id").over(inside)).join(F.broadcast(before), "_range")
            .withColumn("next_id", F.coalesce("next_id", "_before")).drop("_range", "_before"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts, tried on a half-rewritten copy and on the next document.

    The copy ends in the beginning of the next document, by descending id. One row per
    input row; a null text is empty. Rows may repeat an id: each keeps its own text and
    fingerprint, and the next document is the next different id. If that one has several
    texts, the smallest text and the smallest fingerprint stand for it. Other columns are
    ignored.
    """
    docs = id_and_text(docs, id_col, text_col)
    lengths = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("longest"))
    order = materialize(next_ids(lengths), "next-ids")
    heads = (order.select(F.col("doc_id").alias("owner"), "longest", "next_id")
             .join(docs, F.col("next_id") == F.col("doc_id"))
             .select("owner", "next_id", F.substring("text", F.lit(1), F.floor(F.col("longest") / 2).cast("int")).alias("head"))
             .groupBy("owner").agg(F.min("next_id").alias("next_id"), F.min("head").alias("head")))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = docs.join(heads, F.col("doc_id") == F.col("owner")).select(
        "doc_id", "next_id", size.cast("long").alias("n_chars"), "text",
        F.concat(F.substring("text", F.lit(1), size - half), F.substring("head", F.lit(1), half)).alias("edited"))
    both = add_sketch(add_sketch(edited, "text", "own"), "edited", "changed")
    found = materialize(both.select("doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                                    "own", "changed"), "sketches")
    following = found.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("following"))
    return found.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints follow edits, over all documents."""
    return fingerprint_edits(read_documents(spark, data_dir))
