"""Assign records to weighted shards by rendezvous hashing of a stable key.

Every (key, shard) pair gets a pseudo-random exponential waiting time whose rate
is the shard's weight, and the record goes to the shard that comes first. A
shard's time does not depend on the other shards, so adding one moves only the
records that it wins, and removing one moves only the records that it held.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wayfarer.llm.common import materialize, read_documents, utf8

#: Records numbered by one task when slots are handed out.
SLOT_GROUP_ROWS = 250_000


def waiting_time(key: Column, shard: int, weight: float) -> Column:
    """Exponential waiting time of ``shard`` for ``key``: the smallest wins."""
    # The top 52 bits of the hash as a fraction strictly between 0 and 1.
    fraction = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(2 ** 52))
    return -F.log(fraction) / F.lit(float(weight))


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The winning shard number for ``key``; shards of weight 0 get nothing."""
    times = [F.struct(waiting_time(key, s, w).alias("time"), F.lit(int(s)).alias("shard"))
             for s, w in sorted(weights.items()) if w > 0]
    if not times:
        raise ValueError("at least one shard needs a positive weight")
    return (F.least(*times) if len(times) > 1 else times[0]).getField("shard")


def number_slots(rows: DataFrame, shard: str = "shard", key: str = "doc_id", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard may be far larger than one task, so rows are numbered inside
    (shard, key hash) groups of about ``SLOT_GROUP_ROWS`` rows and shifted by the
    sizes of the groups before them. ``rows`` should be a stored table: it is
    read twice.
    """
    groups = max(1, rows.count() // SLOT_GROUP_ROWS)
    # Repeats of one key would share a group, so the row's other columns join the hash.
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(*rows.columns), F.lit(groups)))
    sizes = grouped.groupBy(shard, "_group").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(shard, "_group").orderBy(key)
    return (grouped.withColumn("_number", F.row_number().over(inside) - 1)
            .join(starts, [shard, "_group"])
            .withColumn(slot, (F.col("_start") + F.col("_number")).cast("long"))
            .drop("_group", "_start", "_number"))


def shard_records(rows: DataFrame, weights: Mapping[int, float], key: str = "doc_id",
                  shard: str = "shard") -> DataFrame:
    """Add each record's shard. Null keys share one shard; equal keys always do."""
    return rows.withColumn(shard, rendezvous_shard(F.col(key), weights))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents dealt to equally weighted shards, with a gapless slot in each.

    ``grown_shard`` is the shard that the document would have with one shard more.
    An empty or null text counts 16 bytes of record overhead. An empty table gives
    an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(utf8(text)).alias("text_crc32"))
    dealt = shard_records(docs, {s: 1.0 for s in range(shards)})
    dealt = shard_records(dealt, {s: 1.0 for s in range(shards + 1)}, shard="grown_shard")
    dealt = number_slots(materialize(dealt, "sharded-documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
