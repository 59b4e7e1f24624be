"""Incremental session loads as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.plans.common import default_run_id, resolve_out_dir
from wayfarer.sources import read_table
from wayfarer.sources.tables import RAW_SCHEMAS, conform
from wayfarer.streaming.sessions import in_file_order, latest_sessions, upsert_sessions


def silver_sessions_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           run_id: str | None = None, n_batches: int = 4, fmt: str = "parquet") -> DataFrame:
    """Merge the sessions table into a keyed silver table in ``n_batches`` batches, in file order.

    The raw rows are numbered by file position once and written partitioned
    by batch, so each merge reads and writes only its own batch. The result
    equals a single merge of the whole table, because a session's winner does
    not depend on the order in which its versions arrive.
    """
    run_id = run_id or default_run_id()
    root = f"{resolve_out_dir(spark, out_dir, 'silver_sessions')}/{run_id}"
    raw = conform(read_table(spark, data_dir, "sessions", fmt), RAW_SCHEMAS["sessions"], "sessions") \
        if fmt != "parquet" else spark.read.parquet(f"{data_dir.rstrip('/')}/sessions.parquet")
    numbered = in_file_order(raw, n_batches)
    staged = f"{root}/_batches"
    numbered.write.mode("overwrite").partitionBy("batch").parquet(staged)
    batches = spark.read.parquet(staged)
    for batch in range(n_batches):
        upsert_sessions(batches.where(F.col("batch") == batch).drop("batch"), f"{root}/table", batch)
    return latest_sessions(spark, f"{root}/table")
