"""Near-duplicate documents by HyperMinHash banding and exact confirmation.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets' Jaccard similarity is at least ``THRESHOLD`` percent,
and a group is everything that links connect.

1. One pass hashes every text to its set and keeps the set's size, a key that
   equal sets share, and a HyperMinHash sketch of 512 bytes.
2. Equal sets form one class, represented by its smallest document id.
3. Sketches are cut into bands of several widths. Representatives that share a
   band are candidates. Each is paired with the first and last member of its band
   rather than with every other one, so the pairs grow with the members, not with
   their square. Wide bands hold close texts only, which gives each text of a
   large, loose group a partner that it really links with.
4. Pairs whose collision-corrected sketch estimate could reach the threshold are
   confirmed on the full sets, recomputed from the whole texts: likely links
   first, then what remains between different groups.
5. Confirmed links are joined to groups.
6. Narrow bands that still hold several groups are finished exactly: all their
   members are compared on the full sets, block by block, so that a link between
   any two members of a band joins their groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.components import components
from ledgerwatch.llm.sketches import REGISTERS, estimate_error, estimated_jaccard, sketch
from ledgerwatch.llm.words import hash_words, mix, packed, portions, release_memory, shingle_sets, unpacked
from ledgerwatch.plans.tables import table_path
from ledgerwatch.session import Stages

SHINGLE_WORDS = 5
THRESHOLD = 85          # percent
BAND_WIDTHS = (7, 10, 14, 28)  # registers; sets of similarity 0.85 miss all 36 narrow bands once in a million times
BLOCK_WEIGHT = 1 << 18  # shingles and registers of the band members that are compared at once with as many others
ERROR_MARGIN = 5.0      # standard errors below the threshold at which an estimate rules a pair out

_SKETCHES = "doc_id bigint, n_shingles bigint, set_key binary, sketch binary"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, 1):
        words, bounds = hash_words(batch.column(1))
        sizes, keys, sketches = [], [], []
        for shingles in shingle_sets(words, bounds, SHINGLE_WORDS):
            sizes.append(len(shingles))
            if len(shingles):
                total = np.array([shingles.sum(), mix(shingles).sum()], np.uint64)
                keys.append(total.tobytes())
                sketches.append(sketch(shingles).tobytes())
            else:
                keys.append(None)
                sketches.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "sketch"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each band of a sketch: its key, negative for all but the narrowest bands, and the representative."""
    for batch in batches:
        if not len(batch):
            continue
        registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS)
        nodes = batch.column(0).to_numpy(zero_copy_only=False)
        for width in BAND_WIDTHS:
            count = REGISTERS // width
            multipliers = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
            banded = registers[:, :count * width].reshape(-1, count, width).astype(np.uint64)
            keys = mix((banded * multipliers).sum(axis=2) + mix(np.arange(count, dtype=np.uint64) + np.uint64(width << 20)))
            keys = keys >> np.uint64(1) | np.uint64((width > BAND_WIDTHS[0]) << 63)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(nodes, count))],
                                             ["band", "node"])


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose estimated similarity does not rule a link out, with the estimate."""
    for batch in batches:
        if not len(batch):
            continue
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                       for c in ("sketch_a", "sketch_b"))
        n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
        wanted = THRESHOLD / 100
        bar = wanted - ERROR_MARGIN * estimate_error(n_a, n_b, wanted)
        estimate = estimated_jaccard(left, right, n_a, n_b)
        keep = (estimate >= bar) & (100 * np.minimum(n_a, n_b) >= THRESHOLD * np.maximum(n_a, n_b))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(estimate)],
                                         ["a", "b", "estimate"]).filter(pa.array(keep))
    release_memory()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), packed(batch.column(1))], ["doc_id", "packed"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets reach the threshold."""
    for batch in batches:
        sides = []
        for column in ("packed_a", "packed_b"):
            texts = batch.column(column).dictionary_encode()
            distinct = shingle_sets(*hash_words(unpacked(texts.dictionary)), SHINGLE_WORDS)
            sides.append([distinct[k] for k in texts.indices.to_pylist()])
        keep = []
        for left, right in zip(*sides, strict=True):
            shared = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * shared >= THRESHOLD * (len(left) + len(right) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    release_memory()


def _shared_bands(bands: DataFrame) -> DataFrame:
    """``band, node, n, first, last`` of bands with several members; bands of the same members count once."""
    bands = bands.repartition("band")  # one shuffle serves both the minima and the join
    shared = bands.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.shiftright(F.xxhash64("node"), 16)).alias("members"),
        F.min("node").alias("first"), F.max("node").alias("last")).filter(F.col("first") != F.col("last"))
    shared = shared.groupBy("n", "members", "first", "last").agg(F.max("band").alias("band"))
    return bands.join(shared.drop("members"), "band")


def _pivot_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of each band member with its band's first and last member."""
    pairs = shared.select("node", F.explode(F.array("first", "last")).alias("pivot"))
    return pairs.filter("node != pivot").select(F.least("node", "pivot").alias("a"),
                                                F.greatest("node", "pivot").alias("b")).distinct()


def _open_blocks(members: DataFrame) -> DataFrame:
    """``band, i, j, node, group``: block pairs in which all members of different groups of a band meet.

    ``members`` are ``band, node, n, group``. The band's largest group has blocks
    of its own, which meet the other groups' blocks but not one another.
    """
    weight = F.sum(F.col("n") + REGISTERS)
    bands = members.groupBy("band", "group").agg(weight.alias("weight")).groupBy("band").agg(
        F.sum("weight").alias("total"), F.max(F.struct("weight", "group")).alias("main"), F.count(F.lit(1)).alias("groups"))
    bands = bands.filter("groups > 1").select(
        "band", F.col("main.group").alias("main"), F.ceil((F.col("total") - F.col("main.weight")) / BLOCK_WEIGHT).alias("others"),
        F.ceil(F.col("main.weight") / BLOCK_WEIGHT).alias("mains"))
    in_main, dealt = F.col("group") == F.col("main"), F.xxhash64("node")
    block = F.when(in_main, F.col("others") + F.pmod(dealt, "mains")).otherwise(F.pmod(dealt, "others"))
    met = F.col("others") + F.when(in_main, 0).otherwise(F.col("mains")) - 1
    return members.join(bands, "band").select(
        "band", "node", "group", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("bigint"), met)).alias("other")).select(
        "band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "group")


def _joined_groups(members: pa.Table) -> pa.Table:
    """Pairs of groups that links between any of the ``members (group, packed)`` connect."""
    release_memory()  # of the members before
    sets = shingle_sets(*hash_words(unpacked(members["packed"].combine_chunks())), SHINGLE_WORDS)
    groups = members["group"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of several members add to what two of them share.
    common = times > 1
    keep = common[column]
    row, column = np.repeat(np.arange(len(sets)), sizes)[keep], (np.cumsum(common) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    linked = 100 * shared >= THRESHOLD * (sizes[:, None] + sizes - shared)
    left, right = [], []
    waiting = np.ones(len(sets), bool)
    while waiting.any():
        reached = np.zeros(len(sets), bool)
        new = np.flatnonzero(waiting)[:1]
        while len(new):
            reached[new] = True
            new = np.flatnonzero(linked[new].any(axis=0) & ~reached)
        waiting &= ~reached
        first, *others = np.unique(groups[reached]).tolist()
        left += [first] * len(others)
        right += others
    return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})


def _with_sides(pairs: DataFrame, table: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Attach the columns of both nodes of each pair, as ``<column>_a`` and ``<column>_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)),
                           side, how)
    return pairs


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per row of ``documents (doc_id, text)``: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest doc_id of the row's group and ``kept`` marks
    that document. Null and wordless texts have no shingles and stay alone. A row
    that repeats a doc_id is judged by its own text. A null doc_id names no group:
    its row takes the group of equal texts that have an id, else a null component,
    and is then kept. Other columns are ignored.
    """
    spark = documents.sparkSession
    stages = Stages(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = stages.put(texts.mapInArrow(_sketches, _SKETCHES))
    known = sketched.filter(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    # Representatives: the smallest id of each distinct set.
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = known.join(classes.select(F.col("node").alias("doc_id"), "set_key"), ["doc_id", "set_key"]).select(
        F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "sketch").dropDuplicates(["node", "n", "sketch"])

    shared = stages.put(_shared_bands(nodes.select("node", "sketch").mapInArrow(_bands, "band bigint, node bigint")))
    pairs = stages.put(_with_sides(_pivot_pairs(shared), nodes, ["n", "sketch"]).mapInArrow(_plausible, "a bigint, b bigint, estimate double"))
    busy = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()

    def packed_texts(some: DataFrame) -> DataFrame:
        return stages.put(texts.mapInArrow(_packed, "doc_id bigint, packed binary").join(
            some, F.col("doc_id") == F.col("node")).select("node", "packed"))

    bodies = packed_texts(busy)

    def confirmed(some: DataFrame) -> DataFrame:
        return stages.put(_with_sides(some.select("a", "b"), bodies, ["packed"]).mapInArrow(_confirmed, "a bigint, b bigint"))

    likely = F.col("estimate") >= THRESHOLD / 100
    groups = components(confirmed(pairs.filter(likely)), stages)
    rest = _with_sides(pairs.filter(~likely), groups.select("node", "component"), ["component"], how="left").filter(
        F.coalesce("component_a", "a") != F.coalesce("component_b", "b"))
    found = confirmed(rest)
    if not found.isEmpty():
        groups = components(found.union(groups.select("node", "component")), stages)

    # In bands of up to three members, the first and last one have met all others.
    members = shared.filter("band >= 0 and n > 3").select("band", "node").join(nodes.select("node", "n"), "node").join(
        groups, "node", "left").select("band", "node", "n", F.coalesce("component", "node").alias("group"))
    blocks = stages.put(_open_blocks(members))
    if not blocks.isEmpty():
        bodies = packed_texts(blocks.select("node").distinct())
        found = stages.put(blocks.join(bodies, "node").select("band", "i", "j", "group", "packed").groupBy(
            "band", "i", "j").applyInArrow(_joined_groups, "a bigint, b bigint"))
        if not found.isEmpty():
            groups = components(found.union(groups.select("node", "component")), stages)

    out = sketched.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    out = out.join(groups, "node", "left")
    group = F.coalesce("component", "node", "doc_id")
    result = stages.put(out.select("doc_id", "n_shingles", group.alias("component_id"),
                                   group.eqNullSafe(F.col("doc_id")).alias("kept")))
    stages.drop(keep_last=1)
    return result


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
