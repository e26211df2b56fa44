"""Toxicity scores from restored text.

Every text is read as its words plus the words that the noisy-channel decoder
restores from disguised ones. A word's weight is its log-odds between toxic and
other labelled documents, pulled towards zero by its standard error, so rare
words carry no weight. A text's evidence is the sum over its distinct words,
turned into a probability by a logistic curve fitted to the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.deobfuscation import disguised, letter_model, restore
from ledgerwatch.llm.words import WORD_CHARACTERS, by_portion, hash_word, hash_words, portions
from ledgerwatch.plans.tables import table_path

TRAINING_ROWS = 20_000  # labelled documents to learn from at most, taken in the order of a hash of their ids
ERRORS_OFF = 3.0        # standard errors taken off a word's log-odds
LEAST_WEIGHT = 0.7      # weaker words are left out
EVIDENCE_BOUND = 40     # evidence beyond this counts as this much
HELD_OUT_FOLDS = 5


@dataclass
class ToxicityModel:
    letters: np.ndarray  # trigram costs of the decoder
    words: np.ndarray    # hashes of telling words, ascending
    weights: np.ndarray  # their weights
    slope: float
    offset: float


def _words(column: pa.Array, letters: np.ndarray, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, restored words included, and each one's text index."""
    words, bounds = hash_words(column, WORD_CHARACTERS)
    texts = np.repeat(np.arange(len(column)), np.diff(bounds))
    written, owners = disguised(column)
    for word in written:
        if word not in known:
            known[word] = hash_word(restore(word, letters) or " ")
    restored = np.fromiter((known[word] for word in written), np.uint64, len(written))
    if len(known) > 100_000:  # only a memory of earlier answers
        known.clear()
    return np.concatenate((words, restored)), np.concatenate((texts, owners))


def _evidence(words: np.ndarray, texts: np.ndarray, count: int, telling: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Summed weights of each text's distinct telling words."""
    if not len(telling):
        return np.zeros(count)
    at = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
    found = telling[at] == words
    both = np.unique(texts[found] * len(telling) + at[found])
    total = np.bincount(both // len(telling), weights=weights[both % len(telling)], minlength=count)
    return np.clip(total, -EVIDENCE_BOUND, EVIDENCE_BOUND)


def _fit_curve(rows: list, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through (evidence, toxic, n) rows, by Newton steps."""
    x, y, n = (np.array([float(row[k]) for row in rows]) for k in range(3))
    theta = np.array([1.0, 0.0])
    design = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        gradient = design.T @ (n * (p - y)) + 1e-2 * theta
        curvature = (design * (n * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(curvature, gradient), -1, 1)
    return float(theta[0]), float(theta[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels (doc_id, toxic)`` of documents that have a label.

    The letter model counts all texts; the words' weights come from at most
    ``TRAINING_ROWS`` labelled documents, whose ids are broadcast. Without
    labelled rows every score is the same.
    """
    letters = letter_model(documents)

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in portions(batches, 1):
            words, texts = _words(batch.column(1), letters, known)
            order = np.lexsort((words, texts))
            words, texts = words[order], texts[order]
            new = np.concatenate(([True], (words[1:] != words[:-1]) | (texts[1:] != texts[:-1])))[:len(words)]
            words, texts = words[new], texts[new]
            ends = np.searchsorted(texts, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.view(np.int64)))],
                ["toxic", "words"])

    chosen = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(
        words_of, "toxic int, words array<bigint>").persist()
    try:
        sizes = {row.toxic: row["count"] for row in marked.groupBy("toxic").count().collect()}
        clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
        # Odds of meeting the word in a toxic and in another document, half a document added to each count.
        a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
        rest_a, rest_b = F.lit(toxic) - F.col("toxic") + 0.5, F.lit(clean) - F.col("clean") + 0.5
        odds = F.log(a * rest_b / (b * rest_a))
        sure = F.abs(odds) - ERRORS_OFF * F.sqrt(1 / a + 1 / b + 1 / rest_a + 1 / rest_b)
        counts = marked.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
            F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic"))
        rows = counts.filter(sure >= LEAST_WEIGHT).select("word", (F.signum(odds) * sure).alias("weight")).collect()
        telling = np.array([row.word for row in rows], np.int64).view(np.uint64)
        order = np.argsort(telling)
        telling, weights = telling[order], np.array([row.weight for row in rows])[order]

        def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column = batch.column(1)
                words = column.flatten().to_numpy().view(np.uint64)
                texts = np.repeat(np.arange(len(batch)), np.diff(column.offsets.to_numpy()))
                total = _evidence(words, texts, len(batch), telling, weights)
                yield pa.RecordBatch.from_arrays([pa.array(np.round(total, 1)), batch.column(0)], ["x", "toxic"])

        curve = marked.mapInArrow(sums_of, "x double, toxic int").groupBy("x", "toxic").count().collect()
    finally:
        marked.unpersist()
    slope, offset = _fit_curve(curve) if curve else (1.0, -1.0)
    return ToxicityModel(letters, telling, weights, slope, offset)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that the text is toxic; null counts as empty."""
    known: dict[str, int] = {}

    def judge(column: pa.Array) -> pa.Array:
        total = _evidence(*_words(column, model.letters, known), len(column), model.words, model.weights)
        return pa.array(1 / (1 + np.exp(-(model.slope * total + model.offset))))

    return F.arrow_udf(lambda column: by_portion(judge, column), "double")(text)


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: one in ``HELD_OUT_FOLDS`` by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``documents (doc_id, text)``: ``doc_id, held_out, score, predicted``.

    Labels of held-out documents are not used. Null and empty texts get the
    score of a text without evidence; repeated rows get equal scores.
    """
    model = fit_toxicity(documents, labels.filter(~is_held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                              toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learnt from ``labels``."""
    return score_toxicity(spark.read.parquet(table_path(data_dir, "documents")),
                          spark.read.parquet(table_path(data_dir, "labels")))
