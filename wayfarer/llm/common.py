"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wayfarer.session import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the key and the text, as ``doc_id`` and ``text``; a null text becomes empty."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def utf8(text: Column) -> Column:
    return text.cast("binary")


def running_offsets(parts: DataFrame, order: list[str], size: str, offset: str) -> DataFrame:
    """Exclusive running total of ``size`` over a table of per-partition totals.

    The input has one row per partition or block of the real data, never one
    per record, so ordering it in a single task is safe.
    """
    from pyspark.sql import Window

    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn(offset, F.coalesce(F.sum(size).over(before), F.lit(0)).cast("long"))


def number_rows(rows: DataFrame, order: list[str], number: str) -> DataFrame:
    """Number all rows from 0 in the given order (nulls first), sorted and counted in ranges."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(ranged.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}),
                         "numbered-rows")
    parts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    # One row per partition, so the list is safe to broadcast.
    starts = F.broadcast(running_offsets(parts, ["_part"], "_rows", "_start").drop("_rows"))
    return stored.join(starts, "_part").withColumn(
        number, F.col("_start") + F.col("_row") - F.col("_first")).drop("_part", "_row", "_start", "_first")


__all__ = ["materialize", "read_documents", "id_and_text", "utf8", "running_offsets", "number_rows"]
