"""Keyed rows that arrive in batches, kept in one Parquet table partitioned by ``batch``.

A batch replaces only its own partition, so a batch written twice changes nothing and
the cost of a write is the batch, not the table. ``latest_rows`` picks one row per key
when the table is read. Which row wins depends on the rows alone, not on the order in
which batches arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Store ``rows`` as the partition ``batch`` of the table at ``path``, in place of an earlier attempt."""
    (rows.withColumn("batch", F.lit(int(batch))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Make sure that the table at ``path`` can be read before its first batch; existing rows stay."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of all batches, in the columns of ``schema``."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def latest_rows(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` (nulls lowest), then by the other columns.

    This is a ``max`` per key, so rows are reduced before the shuffle and no key is
    sorted in one task.
    """
    rest = [c for c in rows.columns if c != key and c not in order]
    ranked = F.struct(*[_nulls_lowest(F.col(c)).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in order + rest])
    best = rows.groupBy(key).agg(F.max(ranked).alias("_w"))
    return best.select(*[F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in rows.columns])


def _nulls_lowest(col: Column) -> Column:
    return F.struct(col.isNotNull().alias("present"), col.alias("value"))
