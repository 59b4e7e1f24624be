"""Find license notices by ordered signature rules.

Hundreds of patterns (``license_rules``) run over the normalized words of a text, but only
those whose keyword the text has. Where detections overlap, one that lies wholly inside
another of the same or a higher priority is dropped, so ``GNU Lesser General Public License
2.1`` is not also reported as some unversioned license. Plain phrases are reported always.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wayfarer.llm import license_rules
from wayfarer.llm.common import id_and_text, read_documents, utf8

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a blank.
_NORMAL = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


class Rule(NamedTuple):
    label: str
    section: str
    priority: int
    pattern: re.Pattern


class Detection(NamedTuple):
    """A match from word ``first_word`` on, ``n_words`` long; plain phrases have section ``phrase``."""

    label: str
    section: str
    first_word: int
    n_words: int


@lru_cache(maxsize=1)
def rules_by_keyword() -> dict[bytes, list[Rule]]:
    found = defaultdict(list)
    sections = [*license_rules.SECTIONS, "phrase"]
    texts = [*(getattr(license_rules, name.upper()) for name in license_rules.SECTIONS), license_rules.PHRASES]
    for priority, (section, text) in enumerate(zip(sections, texts, strict=True)):
        for line in text.strip().splitlines():
            label, keyword, pattern = line.split(" ", 2)
            found[keyword.encode()].append(
                Rule(label, section, priority, re.compile(rf"(?<= )(?:{pattern})(?= )".encode())))
    return dict(found)


def words_of(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and all other characters of the UTF-8 text."""
    return text.translate(_NORMAL).split()


def unsuppressed(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop every ``(start, end, rule)`` inside another of the same or a higher priority.

    Of equal detections the first rule's stays. Plain phrases are neither dropped nor
    drop others.
    """
    reach = [-1] * len(license_rules.SECTIONS)  # how far detections of each priority go
    kept = []
    for start, end, rule in sorted(found, key=lambda d: (d[0], -d[1], d[2].priority)):
        if rule.section != "phrase":
            if max(reach[:rule.priority + 1]) >= end:
                continue
            reach[rule.priority] = end
        kept.append((start, end, rule))
    return kept


def detect(words: list[bytes]) -> list[Detection]:
    """All detections in a text's words, in text order."""
    by_keyword = rules_by_keyword()
    rules = [rule for keyword in by_keyword.keys() & set(words) for rule in by_keyword[keyword]]
    if not rules:
        return []
    text, found = b" %b " % b" ".join(words), []
    for rule in rules:
        at = word = 0
        for match in rule.pattern.finditer(text):
            word += text.count(b" ", at, match.start())
            at = match.start()
            found.append((word - 1, word + match[0].count(b" "), rule))
    return [Detection(rule.label, rule.section, start, end - start) for start, end, rule in unsuppressed(found)]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, detections`` for every row, detections in text order.

    Null counts as the empty text, which has no words and no detections. Repeated rows are
    scanned each on their own, and other columns are ignored. Rows never leave their
    partition; a worker holds one batch of texts at a time.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("text", utf8(F.col("text")))
    key = rows.schema["doc_id"].dataType.simpleString()
    kind = pa.list_(pa.struct([("label", pa.string()), ("section", pa.string()), ("first_word", pa.int64()),
                               ("n_words", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                counts.append(len(words))
                found.append([d._asdict() for d in detect(words)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind)],
                                             ["doc_id", "n_words", "detections"])

    return rows.mapInArrow(scan, f"doc_id {key}, n_words long, detections array<struct<label:string, section:string, "
                                 "first_word:long, n_words:long>>")


def label_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license labels of every document, and where its plain phrases stand.

    ``score`` is the confidence of the strongest detection, 0 without any.
    """
    found = scan_licenses(read_documents(spark, data_dir))
    phrases = F.filter("detections", lambda d: d["section"] == "phrase")
    starts = F.transform(phrases, lambda d: d["first_word"])
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda d: d["label"]))), ",")
    confidence = F.create_map(*[F.lit(x) for pair in (license_rules.SECTIONS | {"phrase": 0.3}).items() for x in pair])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: confidence[d["section"]])), F.lit(0.0)).alias("score"))
