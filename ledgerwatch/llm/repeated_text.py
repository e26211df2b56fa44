"""Removing byte strings that occur more than once in a corpus.

Sorting every suffix of a corpus to find its repeats would move many times its
size. As in blockwise suffix sorting with a difference cover, only a sample of
suffixes is sorted, in buckets of equal beginnings, and names of long contexts
settle ties without reading them on. The sample is chosen by content: each
``LENGTH``-byte string is represented by the smallest hash of the ``SEED``-byte
strings in it, so equal strings meet in the same bucket wherever they stand, which
is what a cover is for.

Neighbouring strings with the same representative form a run, and a run's name is
the hash of all the text it spans.

1. A run alone in its bucket repeats nothing, unless it repeats itself.
2. Runs of equal name repeat each other in full.
3. What is left lies at the edges of repeated passages. There, the text of one run
   of every name is brought to its bucket, and strings are compared one by one,
   bucket after bucket. Buckets of very many runs are split by string instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.llm.words import byte_powers, mix, packed, portions, text_bytes, unpacked
from ledgerwatch.plans.tables import table_path
from ledgerwatch.session import Stages

LENGTH = 200
SEED = 32
LARGE_BUCKET = 20_000  # runs; the text of smaller buckets is compared in one piece
PART_BYTES = 1 << 20  # longer texts are hashed in parts that overlap by one string


class _Sums:
    """Prefix sums of a text's bytes, from which the hash of any part follows."""

    def __init__(self, data: np.ndarray):
        up, self.down = byte_powers(max(PART_BYTES + LENGTH, len(data) + 1))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def strings(self, width: int) -> np.ndarray:
        """Hashes of the strings of ``width`` bytes at all positions."""
        return mix((self.sums[width:] - self.sums[:-width]) * self.down[:len(self.sums) - width])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _periodic(seeds: np.ndarray, least: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Runs in whose span a representative occurs twice, so that they may repeat themselves."""
    places = np.flatnonzero(seeds <= least.max())
    places = places[np.isin(seeds[places], least[first])]
    order = np.lexsort((places, seeds[places]))
    near, far = places[order[:-1]], places[order[1:]]
    twice = seeds[near] == seeds[far]
    near, far = near[twice], far[twice]
    order = np.argsort(near)
    # The earliest second occurrence after each position.
    soonest = np.append(np.minimum.accumulate(far[order][::-1])[::-1], np.iinfo(np.int64).max)
    return soonest[np.searchsorted(near[order], first)] <= last + LENGTH - SEED


def runs(data: np.ndarray) -> list[np.ndarray]:
    """First and last string start, bucket, name and whether it is periodic, of each run of a text."""
    found = []
    for a in range(0, max(len(data) - LENGTH + 1, 0), PART_BYTES):
        sums = _Sums(data[a:a + PART_BYTES + LENGTH - 1])
        seeds = sums.strings(SEED)
        least = _least(seeds, LENGTH - SEED + 1)
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        last = np.append(first[1:], len(least)) - 1
        found.append(np.stack([first + a, last + a, least[first].view(np.int64), sums.hashes(first, last + LENGTH).view(np.int64),
                               _periodic(seeds, least, first, last)]))
    return list(np.concatenate(found, axis=1)) if found else [np.zeros(0, np.int64)] * 5


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed(batch.column(2))], ["doc_id", "key", "packed"])


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, 1):
        data, offsets = text_bytes(batch.column(1))
        keys, parts = batch.column(0).to_numpy(), []
        for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            found = runs(data[a:b])
            parts.append([np.full(len(found[0]), keys[k]), *found])
        if parts:
            key, first, last, bucket, name, periodic = (np.concatenate(c) for c in zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                                              pa.array(bucket), pa.array(name), pa.array(periodic > 0)],
                                             ["key", "first", "last", "bucket", "name", "periodic"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each run to compare; for runs of large buckets, a row for each string with its hash as the bucket."""
    names = ["bucket", "key", "first", "piece"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    for batch in portions(batches, 1):
        data, offsets = text_bytes(unpacked(batch.column(1)))
        rows: list[tuple] = []
        for k, (key, spans) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)):
            text = data[offsets[k]:offsets[k + 1]]
            for first, last, bucket, large in {tuple(s.values()) for s in spans}:
                if not large:
                    rows.append((bucket, key, first, text[first:last + LENGTH].tobytes()))
                    continue
                for a in range(first, last + 1, PART_BYTES):
                    b = min(a + PART_BYTES, last + 1)
                    strings = _Sums(text[a:b + LENGTH - 1]).strings(LENGTH).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(strings), pa.array(np.full(b - a, key)),
                                                      pa.array(np.arange(a, b, dtype=np.int32)), pa.nulls(b - a, pa.binary())], names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 4, types, strict=True)],
                                         names)


def _repeats(table: pa.Table) -> pa.RecordBatch:
    """String starts of whole buckets whose strings occur more than once, as spans."""
    keys, first = table.column("key").to_numpy(), table.column("first").to_numpy()
    buckets = table.column("bucket").to_numpy()
    data, offsets = text_bytes(table.column("piece").combine_chunks())
    sizes = np.diff(offsets)
    whole = sizes > 0
    # One row for each string: the row it came from, its start and its hash.
    counts = np.where(whole, sizes - LENGTH + 1, 1)
    rows = np.repeat(np.arange(len(sizes)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = buckets.view(np.uint64)[rows]
    inner = whole[rows]
    if inner.any():
        hashes[inner] = _Sums(data).strings(LENGTH)[offsets[rows[inner]] + within[inner]]
    _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[place] > 1)
    new = np.flatnonzero(np.concatenate(([True], (rows[again][1:] != rows[again][:-1]) | (again[1:] != again[:-1] + 1)))[:len(again)])
    ends = np.append(new[1:], len(again))[:len(new)] - 1
    row = rows[again[new]]
    return pa.RecordBatch.from_arrays([
        pa.array(keys[row]), pa.array((first[row] + within[again[new]]).astype(np.int32)),
        pa.array((first[row] + within[again[ends]]).astype(np.int32))], ["key", "first", "last"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the strings of each bucket; rows come sorted by bucket."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        buckets = table.column("bucket").to_numpy()
        # The last bucket may go on in the next batch.
        cut = int(np.searchsorted(buckets, buckets[-1]))
        if cut:
            yield _repeats(table.slice(0, cut))
        rest = table.slice(cut)
    if rest is not None:
        yield _repeats(rest)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the bytes under the given string starts from each text."""
    for batch in portions(batches, 1):
        data, offsets = text_bytes(unpacked(batch.column("packed")))
        rows = []
        for k, spans in enumerate(batch.column("spans").to_pylist()):
            text = data[offsets[k]:offsets[k + 1]]
            change = np.zeros(len(text) + 1, np.int64)
            for s in spans or ():
                change[s["first"]] += 1
                change[s["last"] + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            starts = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) > 0 and gone[0])
            rest = text[~gone].tobytes()
            rows.append((len(text), len(text) - len(rest), starts, sha256(rest).hexdigest(), rest))
        n, removed, spans, digest, rest = zip(*rows, strict=True) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
            pa.array(digest, pa.string()), pa.array(rest, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """Remove every byte under a ``LENGTH``-byte string that also starts anywhere else in the corpus.

    Per row of ``documents (doc_id, text)``: ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256, kept``, where ``n_spans`` counts the removed stretches and
    ``kept`` are the bytes left, joined. Strings are judged on the input, may
    overlap, and never cross documents. Null texts count as empty; rows that
    repeat are documents of their own, and so remove each other.
    """
    stages = Stages(documents.sparkSession, "repeated-text")
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    found = texts.select("key", "text").mapInArrow(
        _all_runs, "key bigint, first int, last int, bucket bigint, name bigint, periodic boolean").repartition("bucket")
    same = Window.partitionBy("bucket", "name")
    bucket = Window.partitionBy("bucket")
    judged = found.withColumn("alike", F.count(F.lit(1)).over(same)).withColumn(
        "turn", F.row_number().over(same.orderBy("key", "first"))).withColumn(
        "n", F.count(F.lit(1)).over(bucket)).withColumn("single", F.count_if(F.col("alike") == 1).over(bucket)).filter("n > 1 or periodic")
    # A run of each name stands for all of them where others of the bucket are still to be compared.
    compared = ((F.col("single") > 0) | F.col("periodic")) & (F.col("turn") == 1)
    judged = stages.put(judged.select("key", "first", "last", "bucket", (F.col("n") > LARGE_BUCKET).alias("large"), (F.col("alike") > 1).alias("repeated"), compared.alias("compared")).filter(
        "repeated or compared"))

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    moved = texts.mapInArrow(_packed, f"doc_id {doc_id}, key bigint, packed binary")
    unsure = judged.filter("compared").groupBy("key").agg(F.collect_list(F.struct("first", "last", "bucket", "large")).alias("spans"))
    edges = moved.select("key", "packed").join(unsure, "key").mapInArrow(
        _pieces, "bucket bigint, key bigint, first int, piece binary").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _compared, "key bigint, first int, last int")
    gone = judged.filter("repeated").select("key", "first", "last").union(edges).groupBy("key").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))
    return moved.join(gone, "key", "left").select("doc_id", "packed", "spans").mapInArrow(
        _without, f"doc_id {doc_id}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the ``documents`` table without repeated text, as digests."""
    return remove_repeated_text(spark.read.parquet(table_path(data_dir, "documents"))).drop("kept")
