"""Mix documents to target domain weights when most documents have no domain label.

A classifier trained on a labelled table gives every document a probability for each
domain. Projected gradient descent then finds a rate for each document, never negative,
so that the expected tokens of each domain match the targets in the least-squares sense.
A rate is how often a document should be seen: 0.2 is one chance in five, 2 is twice.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wayfarer.llm.common import id_and_text, materialize, read_documents

#: Labelled documents to train on, at most.
TRAINING_ROWS = 20_000
#: Words that the classifier looks for, for each domain.
TELLING_WORDS = 300
#: Gradient steps after which the rates are stored, so that later ones need not repeat them.
STORED_STEPS = 8


def words(text: Column) -> Column:
    """Distinct lower-case runs of letters, and runs of marks such as ``!!``."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|[^\p{L}\p{N}\s]+"), F.lit(0)))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def telling_words(rows: DataFrame, domains: int, each: int = TELLING_WORDS) -> list[str]:
    """The words whose share of documents differs most between one domain and the rest.

    ``rows`` (``label``, ``words``) is the training sample. The difference counts in
    standard errors, so that a rare word needs a clear case.
    """
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    total = sum(sizes.values())
    found = rows.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("label") == k).alias(f"in{k}") for k in range(domains)])
    chosen: set[str] = set()
    for k in range(domains):
        size = sizes.get(k, 0)
        if 0 < size < total:
            inside, everywhere = F.col(f"in{k}") / size, F.col("all") / total
            outside = (F.col("all") - F.col(f"in{k}")) / (total - size)
            error = F.sqrt((everywhere * (1 - everywhere) + 1 / total) * (1 / size + 1 / (total - size)))
            chosen |= {r["word"] for r in found.orderBy(F.desc(F.abs(inside - outside) / error), "word")
                       .limit(each).collect()}
    return sorted(chosen) or ["a"]


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str],
                max_rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """Learn ``domains`` from rows (``doc_id``, ``domain``); other and null domains are left out.

    None if fewer than two domains have labelled documents.

    Of more than ``max_rows`` labels, those with the smallest id hashes are used, which
    also bounds the broadcast.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    chosen = (labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains))
              .select("doc_id", number.cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    rows = materialize(docs.join(F.broadcast(chosen), "doc_id").select("label", words(F.col("text")).alias("words")),
                       "labelled-words")
    if rows.select("label").distinct().count() < 2:
        return None
    known = CountVectorizerModel.from_vocabulary(
        telling_words(rows, len(domains)), inputCol="words", outputCol="features")
    known.setBinary(True).setMinTF(1.0)
    model = LogisticRegression(family="multinomial", maxIter=60, regParam=0.0005, standardization=False)
    return PipelineModel([known, model.fit(known.transform(rows))])


def domain_posteriors(docs: DataFrame, model: PipelineModel, domains: list[str]) -> DataFrame:
    """doc_id, tokens (white-space words, at least 1) and a probability ``p0, p1, ...`` per domain."""
    scored = model.transform(docs.select("doc_id", word_count(F.col("text")).alias("tokens"),
                                         words(F.col("text")).alias("words")))
    scored = scored.withColumn("p", vector_to_array("probability"))
    # A domain that no training row showed may be missing from the model.
    return scored.select("doc_id", F.greatest("tokens", F.lit(1)).alias("tokens"),
                         *[F.coalesce(F.get("p", F.lit(k)), F.lit(0.0)).alias(f"p{k}") for k in range(len(domains))])


def rate_after(steps: list[list[float]], count: int) -> Column:
    """A document's ``rate`` after further gradient steps, each a correction per domain."""
    if not steps:
        return F.col("rate")
    listed = F.array(*[F.array(*map(F.lit, step)) for step in steps])

    def moved(rate: Column, step: Column) -> Column:
        return F.greatest(F.lit(0.0), rate - sum((F.col(f"p{k}") * step[k] for k in range(count)), F.lit(0.0)))

    return F.aggregate(listed, F.col("rate"), moved)


def domain_totals(rated: DataFrame, rate: Column, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each domain at these rates, and how far one unit of each correction moves each of them.

    The second is a domains x domains matrix, summed over the documents that still have a rate to lower.
    """
    pairs = [(k, j) for k in range(count) for j in range(k, count)]
    row = rated.select("*", rate.alias("_rate")).agg(
        *[F.sum(F.col("tokens") * F.col(f"p{k}") * F.col("_rate")) for k in range(count)],
        *[F.sum(F.when(F.col("_rate") > 0, F.col("tokens") * F.col(f"p{k}") * F.col(f"p{j}"))) for k, j in pairs]).first()
    moves = np.zeros((count, count))
    for (k, j), value in zip(pairs, row[count:], strict=True):
        moves[k, j] = moves[j, k] = value or 0.0
    return np.array([v or 0.0 for v in row[:count]]), moves


def fit_rates(scored: DataFrame, weights: Mapping[str, float], tolerance: float = 1e-3,
              max_steps: int = 100, at_most: Collection[str] = ()) -> DataFrame:
    """Add the ``rate`` of every document of ``domain_posteriors``, which should be a stored table.

    The mix is the largest one that needs no domain more than once. The weights of the
    domains in ``at_most`` are upper bounds: such a domain may be scarcer than its weight,
    and the mix does not shrink for it.

    Each gradient step is scaled by how strongly the domains overlap, so a step would meet
    the targets at once if no rate had to stop at 0. A step that does not bring the totals
    closer is replaced by a shorter one that always does. Steps end when every domain is
    within ``tolerance`` of its target, or when a step gains less than 1 % because no rates
    can reach it; then the rates are those of the closest mix found. Each step is one
    aggregation; rates are stored every ``STORED_STEPS`` steps.
    """
    count, goal = len(weights), sum(weights.values())
    share = [w / goal for w in weights.values()]
    rated = scored.withColumn("rate", F.lit(1.0))
    present, everywhere = domain_totals(rated, F.col("rate"), count)
    if not present.any():
        return rated
    wanted = [(s, p) for d, s, p in zip(weights, share, present, strict=True) if s > 0 and d not in at_most]
    if not wanted or any(p <= 0 for _, p in wanted):
        raise ValueError(f"no document can belong to some of the wanted domains {list(weights)}")
    size = min(p / s for s, p in wanted)
    goals = np.array([min(s * size, p) if d in at_most else s * size
                      for d, s, p in zip(weights, share, present, strict=True)])
    safe = np.linalg.pinv(everywhere, hermitian=True)

    def distance(totals: np.ndarray) -> float:
        return float((totals - goals) @ safe @ (totals - goals))

    steps, totals, moves = [], present, everywhere
    for _ in range(max_steps):
        if np.all(np.abs(totals - goals) <= tolerance * np.maximum(goals, 1e-6 * size)):
            break
        for scale in (np.linalg.pinv(moves, hermitian=True), safe):
            step = (scale @ (totals - goals)).tolist()
            then, moving = domain_totals(rated, rate_after([*steps, step], count), count)
            if distance(then) < 0.5 * distance(totals):
                break
        if distance(then) > 0.99 * distance(totals):
            break
        steps, totals, moves = [*steps, step], then, moving
        if len(steps) == STORED_STEPS:
            rated, steps = materialize(rated.withColumn("rate", rate_after(steps, count)), "rates"), []
    return rated.withColumn("rate", rate_after(steps, count))


def mix(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], id_col: str = "doc_id",
        text_col: str = "text", at_most: Collection[str] = ()) -> DataFrame:
    """Rates that mix ``docs`` to ``weights`` (token share wanted of each domain, or allowed if in ``at_most``).

    One row per input row: doc_id, tokens, a probability per domain and ``rate``. A text
    without words counts one token and gets the classifier's prior. With labels of fewer
    than two domains there is nothing to tell apart: all domains are equally likely and
    every rate is 1. Other columns are ignored.
    """
    domains = list(weights)
    texts = id_and_text(docs, id_col, text_col)
    model = fit_domains(texts, labelled, domains)
    if model is None:
        return texts.select("doc_id", F.greatest(word_count(F.col("text")), F.lit(1)).alias("tokens"),
                            *[F.lit(1 / len(domains)).alias(d) for d in domains], F.lit(1.0).alias("rate"))
    scored = materialize(domain_posteriors(texts, model, domains), "domains")
    return fit_rates(scored, weights, at_most=at_most).withColumnsRenamed({f"p{k}": d for k, d in enumerate(domains)})


def drawn(rate: Column, doc_id: Column) -> Column:
    """Whether a document seen once at most is kept at this rate: 0.2 keeps one in five.

    The draw is a hash of the id, so it comes out the same every time.
    """
    return F.pmod(F.xxhash64(F.lit("draw"), doc_id), F.lit(1 << 30)) < rate * F.lit(1 << 30)


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels table as domains: junk, toxic or clean."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk")
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean").alias("domain"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates for all documents that leave little junk and hardly any toxic text in the mix."""
    return mix(read_documents(spark, data_dir), labelled_domains(spark, data_dir),
               {"clean": 0.97, "junk": 0.02, "toxic": 0.01})
