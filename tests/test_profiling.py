"""Ranking and frequency reports against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wayfarer.operators import profiling


def test_rank_matches_python_sort_across_partitions(spark):
    rng = random.Random(5)
    rows = [(f"v{rng.randrange(400)}",) for _ in range(5000)] + [(None,)] * 7
    df = spark.createDataFrame(rows, "value string").repartition(13)
    got = profiling.value_frequencies(df, "value", "n").collect()
    counts = {}
    for (v,) in rows:
        if v is not None:
            counts[v] = counts.get(v, 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert sorted((r.rank, r.value, r.n) for r in got) == [(i + 1, v, n) for i, (v, n) in enumerate(expected)]


def test_preview_is_ordered_and_capped(spark):
    df = spark.createDataFrame([(i,) for i in range(100, 0, -1)], "k int").repartition(7)
    assert [r.k for r in profiling.preview(df, F.col("k")).collect()] == [1, 2, 3, 4, 5]
