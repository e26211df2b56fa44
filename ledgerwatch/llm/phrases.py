"""Phrases whose words stand together more often than chance, mined after Toivonen (1996).

A phrase is two or three words in a row inside one piece of a text, and counts
only for its language. The search never counts a phrase unless the parts it
consists of may be frequent:

1. A sample of the texts proposes words and pairs.
2. A pass over all texts counts every word, and each longer phrase whose first
   and last part are proposed: the proposals and their negative border.
3. Frequent words and pairs that the sample missed become proposals too. While
   there are any, another pass counts the phrases that they open up.

Proposals travel as a bit table of fixed size, so they may grow with the corpus.
A bit shared by chance only makes a pass count more; results do not change. All
counts are exact, up to two phrases that share a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm.words import byte_class, hash_spans, hash_word, mix, portions, text_bytes, word_spans
from ledgerwatch.plans.tables import table_path
from ledgerwatch.session import Stages, bound_batches

LEAST_COUNT = 10
COVERED = 50          # percent of a phrase's places that lie in one longer phrase, from which it is dropped
REPORTED = 2000       # phrases of each language in the report
SAMPLE = 8            # one text in so many proposes phrases
SAMPLE_COUNT = 2      # times that the sample must hold a proposal
FILTER_BITS = 27      # the proposals' table has two to this power bits, 16 MB

BREAKS = byte_class([(0x0A, 0x0D), (0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F)])
WORDS = ~(BREAKS | byte_class([(0x09, 0x09), (0x20, 0x20)]))

# A word has its own hash as first; a longer phrase the hashes of all but its last and all but its first word.
_COUNTS = "size tinyint, first bigint, rest bigint, lang string, word string, n bigint"


def _joined(first: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Hash of the phrase with these parts."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + rest)


def _within(bits: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    slots = phrases & np.uint64(64 * len(bits) - 1)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _filter_of(phrases: DataFrame) -> np.ndarray:
    """The bit table of words and pairs among ``phrases (size, first, rest)``; its size does not depend on them."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, first, rest = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            first, rest = first.view(np.uint64), rest.view(np.uint64)
            at = np.where(size == 1, first, _joined(first, rest)) & np.uint64((1 << FILTER_BITS) - 1)
            bit = np.uint64(1) << (at & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).view(np.int64)), pa.array(bit.view(np.int64))],
                                             ["at", "bits"])

    found = phrases.filter("size < 3").select("size", "first", "rest").mapInArrow(slots, "at bigint, bits bigint").groupBy(
        "at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _counts(texts: DataFrame, known: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """Count the words and phrases of ``texts (lang, text)``.

    Without ``known``, words and pairs are counted; with it, words and the phrases
    whose parts it holds; with ``before`` too, only phrases whose parts were not
    all in that earlier table. A row of size 0 holds a language's number of words.
    """

    def rows(size: int, first: np.ndarray, rest: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
        first, rest = first[chosen], rest[chosen]
        _, at, n = np.unique(_joined(first, rest), return_index=True, return_counts=True)
        alike = np.argsort(first[at])  # neighbours that share a part compress well on their way
        at, n = at[alike], n[alike]
        nothing = pa.nulls(len(at), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(at), size, np.int8)), pa.array(first[at].view(np.int64)), pa.array(rest[at].view(np.int64)),
             nothing, nothing, pa.array(n)], ["size", "first", "rest", "lang", "word", "n"])

    def fresh(first: np.ndarray, rest: np.ndarray, follows: np.ndarray) -> np.ndarray:
        """Places of phrases to be counted in this pass."""
        at = np.flatnonzero(follows)
        if known is not None:
            at = at[_within(known, first[at]) & _within(known, rest[at])]
        if before is not None:
            at = at[~(_within(before, first[at]) & _within(before, rest[at]))]
        return at

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            langs = batch.column(0).dictionary_encode()
            names = langs.dictionary.to_pylist()
            data, offsets = text_bytes(batch.column(1))
            starts, ends = word_spans(data, offsets, WORDS)
            texts = np.searchsorted(offsets, starts, side="right") - 1
            lang = langs.indices.to_numpy()[texts]
            seeds = np.array([hash_word(f"language {name}") for name in names], np.uint64)
            words = mix(hash_spans(data, starts, ends) ^ seeds[lang])
            piece = np.cumsum(BREAKS[data])[starts]
            follows = (texts[1:] == texts[:-1]) & (piece[1:] == piece[:-1])
            if before is None:
                _, at, n = np.unique(words, return_index=True, return_counts=True)
                totals = np.bincount(lang, minlength=len(names))
                spelled = [data[a:b].tobytes().lower().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array([1, 0], np.int8), [len(at), len(names)])),
                     pa.array(np.append(words[at], np.zeros(len(names), np.uint64)).view(np.int64)),
                     pa.array(np.zeros(len(at) + len(names), np.int64)), pa.array([names[k] for k in lang[at]] + names, pa.string()),
                     pa.array(spelled + [None] * len(names), pa.string()), pa.array(np.append(n, totals))],
                    ["size", "first", "rest", "lang", "word", "n"])
            yield rows(2, words[:-1], words[1:], fresh(words[:-1], words[1:], follows))
            if known is not None:
                pairs = _joined(words[:-1], words[1:])
                yield rows(3, pairs[:-1], pairs[1:], fresh(pairs[:-1], pairs[1:], follows[1:] & follows[:-1]))

    return texts.mapInArrow(counted, _COUNTS).groupBy("size", "first", "rest", "lang", "word").agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, stages: Stages) -> DataFrame:
    """``size, first, rest, lang, word, n`` of all words, pairs and triples found ``LEAST_COUNT`` times or more."""
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    sample = _counts(texts.filter(F.pmod(F.xxhash64("text"), F.lit(SAMPLE)) == 0))
    known, before, found = _filter_of(sample.filter(F.col("n") >= SAMPLE_COUNT)), None, None
    while True:
        passed = stages.put(_counts(texts, known, before).filter((F.col("n") >= LEAST_COUNT) | (F.col("size") == 0)))
        found = passed if found is None else found.union(passed)
        before, known = known, known | _filter_of(passed.filter("size > 0"))
        if np.array_equal(known, before):  # no frequent phrase lies outside the proposals
            return found


def _score(both: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * both^2 / (left * right)) in whole numbers of up to 38 digits."""
    wide = [n.cast("decimal(15,0)") for n in (both, left, right)]
    return F.call_function("div", wide[0] * wide[0] * F.lit(1_000_000).cast("decimal(7,0)"), wide[1] * wide[2])


def collocations(documents: DataFrame) -> DataFrame:
    """The ``REPORTED`` most closely bound phrases of each language of ``documents (lang, text)``.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase's count, those of
    its two parts, the language's number of words, and a million times the squared
    count over the product of the parts' counts, for the cut that scores lowest.
    A-Z are lower-cased. Phrases that mostly occur inside one longer phrase are
    left out. A null language counts as ``und``, a null text as empty; repeated
    rows count again. A table without words has no phrases.
    """
    bound_batches(documents.sparkSession)
    stages = Stages(documents.sparkSession, "phrases")
    found = frequent_phrases(documents, stages)
    totals = found.filter("size = 0").select("lang", F.col("n").alias("total"))
    words = found.filter("size = 1").select(F.col("first").alias("id"), "lang", "word", "n")
    phrase = F.arrow_udf(lambda first, rest: pa.array(_joined(
        *(c.to_numpy().view(np.uint64) for c in (first, rest))).view(np.int64)), "bigint")

    first, last = words.select(F.col("id").alias("first"), "lang", "word", F.col("n").alias("l")), words.select(
        F.col("id").alias("rest"), F.col("word").alias("last"), F.col("n").alias("r"))
    pairs = found.filter("size = 2").select("first", "rest", F.col("n").alias("a")).join(first, "first").join(last, "rest")
    pairs = stages.put(pairs.select(phrase("first", "rest").alias("id"), "lang", "word", "last", "a", "l", "r"))

    triples = found.filter("size = 3").select("first", "rest", F.col("n").alias("a"))
    head = pairs.select(F.col("id").alias("first"), "lang", F.concat_ws(" ", "word", "last").alias("head"),
                        F.col("a").alias("head_n"), F.col("l").alias("word_n"))
    tail = pairs.select(F.col("id").alias("rest"), "last", F.col("a").alias("tail_n"), F.col("r").alias("last_n"))
    cut_1, cut_2 = _score(F.col("a"), F.col("word_n"), F.col("tail_n")), _score(F.col("a"), F.col("head_n"), F.col("last_n"))
    longer = triples.join(head, "first").join(tail, "rest").withColumn("early", cut_1 <= cut_2).select(
        "lang", F.concat_ws(" ", "head", "last").alias("phrase"), "a", F.when(F.col("early"), F.col("word_n")).otherwise(
            F.col("head_n")).alias("l"), F.when(F.col("early"), F.col("tail_n")).otherwise(F.col("last_n")).alias("r"))

    inside = triples.select(F.explode(F.array("first", "rest")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
    alone = pairs.join(inside, "id", "left").filter(F.coalesce(100 * F.col("longer") < COVERED * F.col("a"), F.lit(True))).select(
        "lang", F.concat_ws(" ", "word", "last").alias("phrase"), "a", "l", "r")

    scored = alone.union(longer).withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= REPORTED)
    result = stages.put(best.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
    stages.drop(keep_last=1)
    return result


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closely bound phrases of the ``documents`` table."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
