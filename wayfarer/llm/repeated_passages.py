"""Remove passages of words that an earlier document already holds.

Reference blocks are cut side by side, so a window of 13 words always holds one whole
block of 7. Every rolling run of 7 words of every document probes the blocks; hits are
extended to the maximal exact repeats of at least one window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.llm.common import id_and_text, read_documents
from wayfarer.llm.repeats import Units, cut_repeats

WINDOW = 13


def word_symbols(text: str) -> np.ndarray:
    """A hash of each word; words are separated by ASCII white space."""
    from xxhash import xxh64_intdigest

    return np.array([*map(xxh64_intdigest, text.encode().split())], np.uint64)


def _cut(text: str, repeated: np.ndarray) -> tuple[int, int, str]:
    words = text.encode().split()
    kept = [word for word, gone in zip(words, repeated.tolist(), strict=True) if not gone]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word in a run of ``window`` words that also starts in a document with a smaller id.

    Runs are judged on the input, not on what is left. One row per input row: doc_id,
    n_words, n_removed and kept_text, the other words joined by blanks. A null text has no
    words. Ids must be unique integers and not null. Other columns are ignored.
    """
    block = (window + 1) // 2
    units = Units(word_symbols, window, block, indexed=lambda offset: offset % block == 0, rolling=True, within=False)
    return cut_repeats(id_and_text(docs, id_col, text_col), units, _cut,
                       pa.schema({"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}),
                       "n_words long, n_removed long, kept_text string")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
