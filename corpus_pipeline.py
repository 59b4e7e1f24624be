"""Turn a raw ``documents`` table into packed training sequences.

Stages, in order: drop junk, drop exact copies, keep one document of each group of near
copies, thin out toxic text to the share it may have, and pack what is left. Every
stage is stored before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.llm import exact_dedup, mixing, packing, quality, simhash
from wayfarer.session import materialize

#: Documents less likely than this to be of good quality are dropped.
QUALITY_THRESHOLD = 0.3
#: Token shares of the mix. All clean text stays, and toxic text up to its share.
WEIGHTS = {"clean": 0.98, "toxic": 0.02}


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Only the ids of dropped rows are stored and compared; Spark broadcasts them if they are few."""
    return docs.join(materialize(dropped.select("doc_id"), "dropped-ids"), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = quality.fit_quality(docs, _labels(spark, sf_dir))
    scored = quality.add_quality(docs, model, score_col="_quality")
    return scored.where(F.col("_quality") >= QUALITY_THRESHOLD).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, simhash.near_duplicates(docs, words=3, distance=3).where("doc_id != component_id"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labelled = _labels(spark, sf_dir).select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "clean").alias("domain"))
    rates = mixing.mix(docs, labelled, WEIGHTS, at_most=["toxic"])
    return _without(docs, rates.where(~mixing.drawn(F.col("rate"), F.col("doc_id"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns where each piece was packed."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
