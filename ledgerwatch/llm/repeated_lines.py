"""Lines that many documents share, reported as bitmaps of the lines to keep.

Every long line becomes a 128-bit hash of its key. The hashes are dealt to sorted
ranges with the document id and the line's place as further keys, so one very
common line spreads over as many tasks as it needs. Each task streams its range:
the first document of a run of equal hashes keeps its lines, the others lose
theirs once the run has shown enough documents. Only the runs at a range's two
ends may continue elsewhere; they are settled afterwards from one small total for
each of them. No text is moved, and what comes back for a document is a
compressed bitmap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.words import portions
from ledgerwatch.plans.tables import table_path
from ledgerwatch.session import Stages

LEAST_CHARACTERS = 40
LEAST_DOCUMENTS = 5
NO_ID = -1 << 63  # stands for a null document id, below all others

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PLACES = ["high", "low", "doc", "text_key", "line"]


def _long_lines(texts: DataFrame) -> DataFrame:
    """``high, low, doc, text_key, line``: hash and place of every line whose key is long enough."""
    lines = texts.select("doc", "text_key", F.posexplode(F.split("text", "\n")).alias("line", "value")).select(
        "doc", "text_key", "line", F.btrim("value", F.lit(" \t\n\x0b\x0c\r")).alias("value")).filter(
        F.length("value") >= LEAST_CHARACTERS)
    # lower() is much faster, but changes letters beyond A-Z too.
    plain = F.octet_length("value") == F.length("value")
    lines = lines.withColumn("key", F.when(plain, F.lower("value")).otherwise(F.translate("value", _UPPER, _LOWER)))
    return lines.select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), "doc", "text_key", "line")


def _judged(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Lines to drop from one sorted range, and those of its first and last run, marked as ``open``."""

    def out(rows: np.ndarray, is_open: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(c) for c in rows), pa.array(np.full(rows.shape[1], is_open))],
                                          [*_PLACES, "open"])

    leading, held = None, np.zeros((len(_PLACES), 0), np.int64)
    for batch in batches:
        if not len(batch):
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns])
        if leading is None:
            leading = rows[:2, 0]
        first = (rows[:2] == leading[:, None]).all(axis=0)
        if first.any():
            yield out(rows[:, first], True)
            rows = rows[:, ~first]
        rows = np.concatenate((held, rows), axis=1)
        if not rows.shape[1]:
            continue
        new_run = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        new_doc = new_run | np.append(True, rows[2, 1:] != rows[2, :-1])
        run = np.cumsum(new_run) - 1
        docs = np.cumsum(new_doc)
        nth = docs - docs[new_run][run]  # 0 for lines of the run's first document
        enough = np.bincount(run, weights=new_doc)[run] >= least
        yield out(rows[:, enough & (nth > 0)], False)
        # The last run may go on; its first documents are all that the next rows need to know of it.
        held = rows[:, (run == run[-1]) & (nth < least)]
    yield out(held, True)


def shared_lines(texts: DataFrame, stages: Stages) -> DataFrame:
    """``doc, text_key, line`` of every line that its document loses."""
    least = LEAST_DOCUMENTS
    ranged = _long_lines(texts).repartitionByRange("high", "low", F.desc("doc"), "text_key", "line").sortWithinPartitions(
        "high", "low", F.desc("doc"), "text_key", "line")
    judged = stages.put(ranged.withColumn("line", F.col("line").cast("bigint")).mapInArrow(
        lambda batches: _judged(batches, least), "high bigint, low bigint, doc bigint, text_key bigint, line bigint, open boolean"))
    unsure = judged.filter("open")
    runs = unsure.groupBy("high", "low").agg(F.countDistinct("doc").alias("docs"), F.max("doc").alias("top")).filter(
        F.col("docs") >= least)
    # Two runs for each range at most.
    settled = unsure.join(F.broadcast(runs), ["high", "low"]).filter("doc != top")
    return judged.filter("not open").select("doc", "text_key", "line").union(settled.select("doc", "text_key", "line"))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep, dropped = [], []
        for n, lines in zip(batch.column("n_lines").to_pylist(), batch.column("lines"), strict=True):
            if lines.is_valid:
                stays = np.ones(n, bool)
                stays[lines.values.to_numpy()] = False
                keep.append(zlib.compress(np.packbits(stays).tobytes()))
                dropped.append(n - int(np.count_nonzero(stays)))
            else:
                keep.append(None)
                dropped.append(0)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc", "text_key", "n_lines")), pa.array(dropped, pa.int64()), pa.array(keep, pa.binary())],
            ["doc", "text_key", "n_lines", "n_dropped", "keep"])


def _keyed(documents: DataFrame) -> DataFrame:
    """``doc, text_key, text``: rows that repeat an id are told apart by a hash of their text."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("text_key"),
                            text.alias("text"))


def _line_bitmaps(texts: DataFrame, stages: Stages) -> DataFrame:
    lost = shared_lines(texts, stages).groupBy("doc", "text_key").agg(F.collect_set("line").alias("lines"))
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    sizes = texts.select("doc", "text_key", lines.cast("bigint").alias("n_lines")).distinct()
    return sizes.join(lost, ["doc", "text_key"], "left").select("doc", "text_key", "n_lines", "lines").mapInArrow(
        _bitmaps, "doc bigint, text_key bigint, n_lines bigint, n_dropped bigint, keep binary")


def line_bitmaps(documents: DataFrame) -> DataFrame:
    """Which lines of ``documents (doc_id, text)`` stay when each shared line is left to one document.

    A line's key is the line without white space at its ends, A-Z lower-cased. Keys of
    at least ``LEAST_CHARACTERS`` found in at least ``LEAST_DOCUMENTS`` documents stay
    only in the document of largest id, there as often as they occur.

    Returns ``doc_id, text_key, n_lines, n_dropped, keep`` for every document. ``keep``
    is a zlib-compressed bitmap, first line in the highest bit, for :func:`kept_text`;
    null where all lines stay. Null and empty texts have one empty line. Rows that
    repeat id and text have one result; rows that share only the id count as one
    document but have results of their own, told apart by ``text_key``, the
    ``xxhash64`` of the text. A null id counts as the smallest.
    """
    found = _line_bitmaps(_keyed(documents), Stages(documents.sparkSession, "line-bitmaps"))
    return found.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text_key", "n_lines", "n_dropped", "keep")


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that its bitmap keeps, joined; all of them without a bitmap."""

    def chosen(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
        out = []
        for batch in portions([pa.RecordBatch.from_arrays([texts, bitmaps], ["text", "keep"])]):
            for value, bitmap in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if value is not None and bitmap is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
                    value = "\n".join(line for line, bit in zip(value.split("\n"), bits) if bit)
                out.append(value)
        return pa.array(out, pa.string())

    return F.arrow_udf(chosen, "string")(text, keep)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without shared lines, as a digest of each text."""
    texts = _keyed(spark.read.parquet(table_path(data_dir, "documents")))
    bitmaps = _line_bitmaps(texts, Stages(spark, "line-bitmaps"))
    return texts.join(bitmaps, ["doc", "text_key"]).select(
        F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_lines", "n_dropped",
        F.sha2(kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256"))
