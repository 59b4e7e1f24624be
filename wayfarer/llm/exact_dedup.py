"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so (after a line or sentence end), so
equal passages give equal chunks wherever they stand. Chunks are deduplicated
once, as text, which also proves that each identifier names one chunk only. From
then on a document is its recipe, the ordered list of chunk identifiers: two texts
are equal exactly when their recipes are, and long texts need not move again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wayfarer.llm.common import id_and_text, materialize, read_documents

#: Characters in a chunk: at least, and at most where no line or sentence ends.
MIN_CHUNK, MAX_CHUNK = 512, 4096


def cut_chunks(text: Column, smallest: int = MIN_CHUNK, largest: int = MAX_CHUNK) -> Column:
    """The chunks of a text in order; joined they give the text back, and an empty text has none."""
    pattern = rf"(?s).{{{smallest},{largest - 1}}}?(?<=[\n.!?])|.{{1,{largest}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_id(chunk: Column) -> Column:
    return F.substring(F.unhex(F.sha2(chunk, 256)), 1, 16)


def chunk_store(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every distinct chunk once: chunk_id, chunk."""
    chunks = id_and_text(docs, id_col, text_col).select(F.explode(cut_chunks(F.col("text"))).alias("chunk"))
    return chunks.select(chunk_id(F.col("chunk")).alias("chunk_id"), "chunk").distinct()


def verify_identifiers(store: DataFrame) -> None:
    """Raise if two different chunks share an identifier."""
    shared = store.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("chunks")).filter("chunks > 1")
    if not shared.isEmpty():
        raise ValueError("two different chunks have the same identifier; use a longer one")


def recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text_sha256 and the recipe: the chunk identifiers in order, concatenated."""
    text = F.col("text")
    parts = F.transform(cut_chunks(text), chunk_id)
    return id_and_text(docs, id_col, text_col).select(
        "doc_id", F.sha2(text, 256).alias("text_sha256"),
        F.unhex(F.array_join(F.transform(parts, F.hex), "")).alias("recipe"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and keep the row with the largest id of each group.

    One row per input row: doc_id, keep_id, group_size, kept, text_sha256. Null
    counts as the empty text; all empty texts are one group. If rows repeat an id,
    each copy is judged like its id. Other columns are ignored.
    """
    verify_identifiers(chunk_store(docs, id_col, text_col))
    listed = materialize(recipes(docs, id_col, text_col), "recipes")
    # A group can hold a large share of all rows: it is summed before the shuffle. With the
    # sums stored, the join back shuffles both sides anew, so adaptive execution can split a
    # hot recipe; straight after the aggregation it could not.
    groups = materialize(listed.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "recipe-groups")
    return listed.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's whole text, and which row of each group stays."""
    return exact_duplicates(read_documents(spark, data_dir))
