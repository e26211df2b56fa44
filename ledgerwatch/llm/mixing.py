"""Mixing documents so that domains reach target shares of the tokens.

A document seldom belongs to one domain. A classifier learnt from labelled rows
gives each document its probabilities of all domains, and the mix is planned on
those: every document gets a rate (how often to use it, 0 or more) such that the
expected tokens of each domain match the targets, while rates stay as near to one
another as that allows. The rates solve a nonnegative least-squares problem by
projected gradient steps.

A step needs only the domains' expected totals under the current rates, one short
row, and a rate follows from the document's own probabilities and the steps taken
so far. So each step is one aggregation over a slim table and nothing that grows
with the corpus is ever collected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.words import by_portion, hash_words, portions
from ledgerwatch.plans.tables import table_path
from ledgerwatch.session import Stages

FEATURE_BITS = 14        # words share 16,384 features
TRAINING_ROWS = 20_000   # labelled documents to learn from at most, in the order of a hash of their ids
EVIDENCE_WORDS = 50      # a text counts as this many independent words at most, which keeps memberships soft
STEPS = 60               # projected gradient steps at most
DAMPING = 0.7
TOLERANCE = 1e-4         # gap between a domain's share and its target at which steps end

# Shares of the mix by domain; domains are the language and the quality label of a document.
TARGETS = {
    "en high": 0.50, "de high": 0.14, "es high": 0.14, "fr high": 0.14,
    "en low": 0.02, "de low": 0.02, "es low": 0.02, "fr low": 0.02,
}


def _slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature of every word of a column, and the bounds of each text's words."""
    words, bounds = hash_words(column)
    return (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), bounds


def fit_domains(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> np.ndarray:
    """Log-probability of each feature (rows) in each domain (columns), with the domains' own in a last row.

    Learnt from ``labelled (doc_id, domain)`` rows of at most ``TRAINING_ROWS``
    documents, whose ids are broadcast. Other domains are ignored. Without any
    row all domains are equally likely.
    """
    size = 1 << FEATURE_BITS
    chosen = labelled.filter(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("domain").alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(domains) * (size + 1), np.int64)
        for batch in portions(batches):
            owners = np.array([domains.index(d) for d in batch.column(1).to_pylist()], np.int64) * (size + 1)
            slots, bounds = _slots(batch.column(0))
            counts += np.bincount(np.repeat(owners, np.diff(bounds)) + slots, minlength=len(counts))
            counts += np.bincount(owners + size, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["cell", "n"])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain").mapInArrow(
        counted, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(domains) * (size + 1))
    for row in rows:
        counts[row.cell] = row.n
    counts = counts.reshape(len(domains), size + 1).T
    common = counts[:size].sum(axis=1, keepdims=True) + 0.5
    # Rare features lean towards their share of all text.
    likely = counts[:size] + 5 * common / common.sum() * size / 100
    own = counts[size:] + 1
    return np.log(np.concatenate((likely / likely.sum(axis=0), own / own.sum())))


def memberships(text: Column, model: np.ndarray) -> Column:
    """Struct of ``tokens``, the text's number of words, and ``domains``, its probability of each domain."""

    def judged(column: pa.Array) -> pa.Array:
        slots, bounds = _slots(column)
        sums = np.zeros((len(column), model.shape[1]))
        tokens = np.diff(bounds)
        filled = np.flatnonzero(tokens)
        if len(filled):
            sums[filled] = np.add.reduceat(model[slots], bounds[filled])
        scores = sums * (np.minimum(tokens, EVIDENCE_WORDS) / np.maximum(tokens, 1))[:, None] + model[-1]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        scores /= scores.sum(axis=1, keepdims=True)
        return pa.StructArray.from_arrays([pa.array(tokens.astype(np.int64)), pa.array(list(scores), pa.list_(pa.float64()))],
                                          ["tokens", "domains"])

    return F.arrow_udf(lambda column: by_portion(judged, column), "struct<tokens: bigint, domains: array<double>>")(text)


def _rates(domains: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after the steps taken so far: each one moves along the gradient, then back to 0 where it fell below."""
    rates = np.ones(len(domains))
    for step in steps:
        rates = np.maximum(0.0, rates - domains @ step)
    return rates


def document_rates(judged: DataFrame, targets: list[float]) -> Column:
    """Rate of each row of ``judged (tokens, domains)``, as an expression over ``domains``.

    ``targets`` are the domains' shares, in order. A target that no document can
    serve is approached as far as possible.
    """
    count = len(targets)

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, float]:
        """Expected tokens of the domains under the rates, their second moments over rows still in use, and all tokens."""

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(count + count * count + 1)
            for batch in batches:
                tokens = batch.column(0).to_numpy().astype(float)
                domains = batch.column(1).flatten().to_numpy().reshape(-1, count)
                rates = _rates(domains, steps)
                used = tokens * (rates > 0)
                sums += np.concatenate(((rates * tokens) @ domains, ((domains * used[:, None]).T @ domains).ravel(), [tokens.sum()]))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(sums)], ["at", "value"])

        rows = judged.select("tokens", "domains").mapInArrow(added, "at bigint, value double").groupBy("at").agg(
            F.sum("value").alias("value")).collect()
        sums = np.zeros(count + count * count + 1)
        for row in rows:
            sums[row.at] = row.value
        return sums[:count], sums[count:-1].reshape(count, count), sums[-1]

    steps: list[np.ndarray] = []
    wanted = np.array(targets) / sum(targets)
    while len(steps) < STEPS:
        expected, moments, tokens = totals(steps)
        gap = expected / max(tokens, 1.0) - wanted
        if not tokens or np.abs(gap).max() < TOLERANCE:
            break
        # The gradient in the metric of the rows in use, so that rare domains move as fast as common ones.
        steps.append(DAMPING * np.linalg.solve(moments / tokens + 1e-4 * np.eye(count), gap))

    def rated(column: pa.Array) -> pa.Array:
        return pa.array(_rates(column.flatten().to_numpy().reshape(-1, count), steps))

    return F.arrow_udf(rated, "double")(F.col("domains"))


def mix_documents(documents: DataFrame, labelled: DataFrame, targets: dict[str, float],
                  keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``tokens, domain, rate, copies`` of each row of ``documents (doc_id, text)``.

    ``domain`` is the likeliest one and ``rate`` how often to use the document on
    average; ``copies`` rounds it up or down by a hash of the id, so that equal ids
    get equal copies and the expected tokens stay on target. Null and wordless
    texts have no tokens and the rate of an average text.
    """
    stages = Stages(documents.sparkSession, "mixing")
    domains = sorted(targets)
    model = fit_domains(documents, labelled, domains)
    judged = stages.put(documents.select(*keep, memberships(F.col("text"), model).alias("m")).select(*keep, "m.*"))
    likeliest = F.array_position("domains", F.array_max("domains")).cast("int")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return judged.select(*keep, "tokens", F.element_at(F.array(*map(F.lit, domains)), likeliest).alias("domain"),
                         document_rates(judged, [targets[d] for d in domains]).alias("rate")).withColumn(
        "copies", F.floor(F.col("rate") + chance).cast("int"))


def language_and_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` of labelled documents: language, then "high" or "low" quality."""
    known = labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return documents.select("doc_id", "lang").join(F.broadcast(known), "doc_id").select(
        "doc_id", F.concat("lang", F.when(F.col("quality") > 0, " high").otherwise(" low")).alias("domain"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of the ``documents`` table for the shares of ``TARGETS``."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return mix_documents(documents, language_and_quality(documents, labels), TARGETS)
