"""The prefix trie of a table of conversations, with totals over every subtree.

A node stands for the conversations that begin with the same turns. Its key is a
128-bit hash of those turns. Totals over subtrees are rolled up in depth bands:

1. Inside a band of ``BAND`` levels, each node adds its values to its ancestors
   back to the band's top level, so no node reaches more than ``BAND`` others.
2. The nodes at the tops of bands form a trie of their own, ``BAND`` times less
   deep, whose totals are found in the same way.
3. The finished totals of these nodes are added to the ancestors in the band above.

A trie of depth d thus takes log(d) / log(BAND) rounds. A conversation may have any
number of turns: hashes and depths come from stretches of bounded length and a
small total for each stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.functions.ordering import numbered
from ledgerwatch.session import Stages

BAND = 32             # levels, a divisor of the turns in a stretch
STRETCH_BITS = 12     # turns of one conversation in a task at most, and conversation ids in one piece of text, as a power of two
CROWDED_SHARE = 1000  # a node with more than one in so many of all nodes as children is looked up by broadcast

_NODE = "struct<a: bigint, b: bigint>"


def _root() -> Column:
    return F.struct(F.lit(0), F.lit(0)).cast(_NODE)


def turn_depths(turns: DataFrame, order: list[Column], stages: Stages) -> DataFrame:
    """Add ``depth``, the place of each turn in its ``conv_id`` from 1, in the given order."""
    rows = numbered(turns, ["conv_id", *order], stages).withColumn("stretch", F.shiftright("position", STRETCH_BITS))
    earlier = Window.partitionBy("conv_id").orderBy("stretch")
    starts = rows.groupBy("conv_id", "stretch").agg(F.min("position").alias("start")).withColumn("start", F.min("start").over(earlier))
    return rows.join(starts, ["conv_id", "stretch"]).withColumn("depth", F.col("position") - F.col("start") + 1).drop(
        "position", "stretch", "start")


def _steps(turns: DataFrame, stages: Stages) -> DataFrame:
    """``conv_id, depth, node, up, bytes``: the path of each conversation below the root."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).cast("bigint").alias("bytes"))
    rows = turn_depths(hashed, [F.asc_nulls_first("turn"), F.col("a"), F.col("b")], stages).select(
        "conv_id", "depth", "bytes", F.shiftright(F.col("depth") - 1, STRETCH_BITS).alias("stretch"),
        F.xxhash64("a", "depth").alias("a"), F.xxhash64("b", "depth").alias("b")).repartition("conv_id", "stretch")
    # The xor of all turns' hashes up to a place: inside its stretch, and over the stretches before.
    inside = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("x"), F.bit_xor("b").alias("y")).select(
        "conv_id", "stretch", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in "xy"))
    rows = rows.withColumn("own_a", F.bit_xor("a").over(inside)).withColumn("own_b", F.bit_xor("b").over(inside)).join(
        before, ["conv_id", "stretch"])
    a, b = F.col("own_a").bitwiseXOR(F.col("x")), F.col("own_b").bitwiseXOR(F.col("y"))
    return stages.put(rows.select("conv_id", "depth", F.struct(a.alias("a"), b.alias("b")).alias("node"), F.struct(
        a.bitwiseXOR(F.col("a")).alias("a"), b.bitwiseXOR(F.col("b")).alias("b")).alias("up"), "bytes"))


def _paths(steps: DataFrame) -> DataFrame:
    """Add ``above``: the nodes over each step, from the nearest top of a band above it."""
    depth = F.col("depth") - 1
    band = Window.partitionBy("conv_id", "stretch", "band").orderBy("depth")
    return steps.withColumn("stretch", F.shiftright(depth, STRETCH_BITS)).repartition("conv_id", "stretch").withColumn(
        "band", F.floor(depth / BAND)).withColumn("above", F.collect_list("up").over(band)).drop("stretch", "band")


def _lifted(rows: DataFrame) -> DataFrame:
    """The values of ``rows`` for each of the nodes above them."""
    return rows.select((F.col("depth") - F.size("above")).alias("top"), F.posexplode("above").alias("at", "node"), "leaves", "saved").select(
        "node", (F.col("top") + F.col("at")).alias("depth"), "leaves", "saved")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _subtree_totals(nodes: DataFrame, paths: DataFrame, height: int, stages: Stages) -> DataFrame:
    """``node, depth, leaves, saved`` summed over the subtree of each of ``nodes (node, depth, above, leaves, saved)``."""
    values = ["node", "depth", "leaves", "saved"]
    at_top = F.col("depth") % BAND == 0
    inside = _summed(nodes.select(values).union(_lifted(nodes.filter(~at_top))))
    if height < BAND:
        return inside
    inside = stages.put(inside)
    tops = _paths(paths.filter(at_top).select("conv_id", (F.col("depth") / BAND).cast("bigint").alias("depth"), "node",
                                              F.col("above")[0].alias("up")))
    above = tops.groupBy("node").agg(F.min(F.struct("conv_id", "above")).getField("above").alias("above"))
    upper = inside.filter(at_top).withColumn("depth", (F.col("depth") / BAND).cast("bigint")).join(above, "node", "left").withColumn(
        "above", F.coalesce("above", F.array().cast(above.schema["above"].dataType)))
    done = stages.put(_subtree_totals(upper, tops, height // BAND, stages).withColumn("depth", F.col("depth") * BAND).select(values))
    handed_on = _lifted(done.filter("depth > 0").join(nodes.select("node", "above"), "node"))
    return _summed(inside.union(handed_on).filter(~at_top).union(done))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined pieces, which arrive in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist(), strict=True):
            if key == node:
                digest.update(f",{piece}".encode())
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, sha256(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], batch.schema.field("node").type),
                                          pa.array([d for _, d in done], pa.string())], ["node", "digest"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.struct([("a", pa.int64()), ("b", pa.int64())])),
                                          pa.array([digest.hexdigest()])], ["node", "digest"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node, joined range by range so that no task holds them all."""
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ends.groupBy("node", F.shiftright("conv_id", STRETCH_BITS).alias("range")).agg(F.array_join(ids, ",").alias("piece"))
    return pieces.repartition("node").sortWithinPartitions("node", "range").select("node", "piece").mapInArrow(
        _digests, f"node {_NODE}, digest string")


def _parents(nodes: DataFrame) -> DataFrame:
    """``node, parent_conv_id`` of all nodes but the root; nodes with very many children don't gather them in one task."""
    children = nodes.filter("depth > 0").select("node", "up")
    known = nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    limit = nodes.count() / CROWDED_SHARE
    crowded = F.broadcast(known.filter(F.col("n_children") > limit).drop("n_children"))  # fewer than CROWDED_SHARE rows
    rest = known.filter(F.col("n_children") <= limit).drop("n_children")
    return children.join(crowded, "up").union(children.join(crowded, "up", "left_anti").join(rest, "up")).drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    A node of depth d stands for the first d turns, compared by role and text; the root
    stands for none. Returns ``conv_id`` (smallest conversation that begins so),
    ``depth, parent_conv_id, n_convs, n_children``, then over the node's subtree
    ``n_leaves`` and ``saved_tokens`` (UTF-8 bytes of last turns that need not be
    read again, one for each conversation after the first), and ``ends_sha256`` of the
    comma-joined ids of conversations that end here.

    ``conversations (conv_id)`` may name some without turns; they end at the root. Turns
    are ordered by ``turn``, null first, equal numbers by a hash of their content, so
    repeated rows are turns of their own. A null role or text counts as empty; rows
    without ``conv_id`` are left out. Without conversations there is no node.
    """
    stages = Stages(turns.sparkSession, "prefix-trie")
    steps = _steps(turns, stages)
    paths = _paths(steps)
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).getField("node").alias("node"))
    if conversations is None:
        ends = last
    else:
        everyone = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter("conv_id is not null").distinct()
        ends = everyone.join(last, "conv_id", "full").select("conv_id", F.coalesce("node", _root()).alias("node"))
    ends = stages.put(ends)

    first = F.min(F.struct("conv_id", "depth", "up", "bytes", "above")).alias("first")
    begun = paths.groupBy("node").agg(first, F.count(F.lit(1)).alias("n_convs")).select("node", "first.*", "n_convs")
    nothing = F.array().cast(begun.schema["above"].dataType)
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        _root().alias("node"), "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast(_NODE).alias("up"),
        F.lit(0).cast("bigint").alias("bytes"), nothing.alias("above"), "n_convs")
    begun = stages.put(begun.union(root))
    counts = begun.filter("depth > 0").groupBy(F.col("up").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stages.put(begun.join(counts, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    valued = nodes.select("node", "depth", "above", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    height = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(valued, paths, height, stages).drop("depth")
    result = nodes.join(_parents(nodes), "node", "left").join(totals, "node").join(_end_digests(ends), "node", "left")
    result = stages.put(result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
    stages.drop(keep_last=1)
    return result
