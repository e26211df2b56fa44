"""SimHash fingerprints of whole texts, and their neighbours within a Hamming radius.

Each distinct word votes on 128 bits with its hash; longer words, which are rarer,
weigh more. Two 32-bit counters share a long, so one sum counts the votes on two
bits, and votes are added up where the text is read before anything is shuffled.

Fingerprints within ``radius`` bits of each other agree on at least two of
``radius + 2`` blocks. One table for each pair of blocks, keyed by the pair's
bits, therefore finds every neighbour by equality. Everything here is built from
Spark's own functions.

Joins whose sides both grow with the documents ask for a merge, since a copy of
either side would otherwise pass through the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.ordering import numbered
from ledgerwatch.plans.tables import table_path
from ledgerwatch.session import Stages

BITS = 128
RADIUS = 6
SEARCH_EVERY = 50   # documents whose id is divisible by this are searched for
_LANES = (1 << 32) | 1
_LOW = (1 << 32) - 1
_NO_ID = -(1 << 63)


def _votes() -> list[Column]:
    """One sum for each pair of bits 32 apart, over exploded ``word`` rows."""
    weight = F.pow(F.greatest(F.least(F.length("word"), F.lit(7)) - 3, F.lit(1)), 2).cast("bigint")
    weight = F.when(F.col("word").isNotNull(), weight)
    sums = [F.sum(weight).alias("weight")]
    for half in range(2):
        hashed = F.xxhash64("word", F.lit(half))
        sums += [F.sum(F.shiftright(hashed, k).bitwiseAND(F.lit(_LANES)) * weight).alias(f"v{half}_{k}") for k in range(32)]
    return sums


def _half(half: int) -> Column:
    """64 bits of the fingerprint: those whose votes weigh more than half."""
    bits = F.lit(0).cast("bigint")
    for k in range(32):
        votes = F.coalesce(f"v{half}_{k}", F.lit(0))
        for shift, count in ((k, votes.bitwiseAND(F.lit(_LOW))), (k + 32, F.shiftright(votes, 32))):
            bits = bits.bitwiseOR(F.shiftleft((count * 2 > F.coalesce("weight", F.lit(0))).cast("bigint"), shift))
    return bits


def text_fingerprints(texts: DataFrame, by: list[str]) -> DataFrame:
    """``by``, ``high`` and ``low``: the fingerprint of each ``text``, one for each value of the columns ``by``.

    Texts that differ only in case or white space have equal fingerprints. Null
    and wordless texts have all bits zero.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"\s+"))
    rows = texts.select(*by, F.explode_outer(words).alias("word")).withColumn("word", F.nullif("word", F.lit("")))
    votes = rows.groupBy(*by).agg(*_votes())
    return votes.select(*by, _half(1).alias("high"), _half(0).alias("low"))


def likeness(high: str, low: str, other_high: str, other_low: str) -> Column:
    """Share of equal bits."""
    apart = F.bit_count(F.col(high).bitwiseXOR(F.col(other_high))) + F.bit_count(F.col(low).bitwiseXOR(F.col(other_low)))
    return 1 - apart / BITS


def as_text(high: str, low: str) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def _block_tables(fingerprints: DataFrame, radius: int) -> DataFrame:
    """One row for each pair of blocks: a hash of the pair's number and bits as ``block_key``."""
    count = radius + 2
    edges = [64 * k * 2 // count for k in range(count + 1)]
    blocks = []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        cut = min(end, 64) if start < 64 else end
        part = F.shiftright("low" if start < 64 else "high", start % 64).bitwiseAND(F.lit((1 << (cut - start)) - 1))
        if cut < end:  # the block lies across both halves
            part = part.bitwiseOR(F.shiftleft(F.col("high").bitwiseAND(F.lit((1 << (end - 64)) - 1)), cut - start))
        blocks.append(part)
    keys = [F.xxhash64(F.lit(k), a, b) for k, (a, b) in enumerate(combinations(blocks, 2))]
    return fingerprints.withColumn("block_key", F.explode(F.array(*keys)))


def neighbours(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All fingerprints within ``radius`` bits of each query's: ``high, low, near_high, near_low, distance``.

    Both tables have ``high`` and ``low``. Equal fingerprints count once, so a
    group of copies of any size is one row on either side.
    """
    asked = _block_tables(queries.select("high", "low").distinct(), radius)
    known = _block_tables(fingerprints.select("high", "low").distinct(), radius).withColumnsRenamed(
        {"high": "near_high", "low": "near_low"})
    distance = F.bit_count(F.col("high").bitwiseXOR(F.col("near_high"))) + F.bit_count(F.col("low").bitwiseXOR(F.col("near_low")))
    return asked.join(known.hint("merge"), "block_key").drop("block_key").withColumn("distance", distance).filter(
        F.col("distance") <= radius).distinct()


def edited_likeness(documents: DataFrame, stages: Stages) -> DataFrame:
    """Fingerprints of each document and of an edited copy, which ends with the start of the next document.

    The copy's last third (rounded down) is replaced by as many characters of the
    next document in descending order of ids, after the last one the first.
    Equal rows count as one document in that order; null ids come last and null
    texts count as empty. Returns ``doc_id, n_chars, edited_sha256, high, low,
    edited_high, edited_low, next_high, next_low`` for every row.
    """
    # The key holds the id, so that every later step reads one and the same shuffle of the texts.
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("bigint").alias("id"), F.xxhash64(text).alias("hash"),
                             text.alias("text"))
    key, asker = ["id", "hash"], [F.col("asker_id").alias("id"), F.col("asker_hash").alias("hash")]
    slim = texts.groupBy(*key).agg(F.max(F.length("text")).alias("n"))
    order = stages.put(numbered(slim, [F.col("id").desc(), F.col("hash")], stages))
    last = order.agg(F.max("position")).first()[0] or 0
    before = order.select(F.col("id").alias("asker_id"), F.col("hash").alias("asker_hash"),
                          F.when(F.col("position") == last, 0).otherwise(F.col("position") + 1).alias("position"),
                          F.floor(F.col("n") / 3).cast("int").alias("asked"))
    # What each document has to hand to the one before it.
    asked = stages.put(order.select(*key, "position").join(before.hint("merge"), "position").drop("position"))

    pieces = texts.join(asked.hint("merge"), key).select(*asker, F.substring("text", F.lit(1), F.col("asked")).alias("piece")).groupBy(
        *key).agg(F.max("piece").alias("piece"))  # rows that repeat hand over the same piece
    n = F.length("text")
    edited = texts.join(pieces.hint("merge"), key).select(
        F.monotonically_increasing_id().alias("row"), *key, n.cast("bigint").alias("n_chars"), "text",
        F.concat(F.substring("text", F.lit(1), n - F.floor(n / 3).cast("int")), "piece").alias("edited"))
    # Grouping by the key first keeps the votes where the texts are.
    one = [*key, "row", "n_chars", "edited_sha256"]
    sides = edited.withColumn("edited_sha256", F.sha2("edited", 256)).select(*one, F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("text")), F.struct(F.lit(1).alias("side"), F.col("edited").alias("text")))).alias("s"))
    both = text_fingerprints(sides.select(*one, "s.side", "s.text"), [*one, "side"]).groupBy(*one).agg(
        *(F.max(F.when(F.col("side") == side, F.col(c))).alias(name + c) for side, name in ((0, ""), (1, "edited_"))
          for c in ("high", "low")))
    both = stages.put(both.drop("row"))
    following = both.join(asked.hint("merge"), key).groupBy(*asker).agg(F.max_by(F.struct("high", "low"), "high").alias("next"))
    return both.join(following.hint("merge"), key).select(
        F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "n_chars", "edited_sha256", "high", "low", "edited_high", "edited_low",
        F.col("next.high").alias("next_high"), F.col("next.low").alias("next_low"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, their likeness to an edited copy's and the next document's.

    ``n_near`` is the number of documents within ``RADIUS`` bits, itself included,
    for every ``SEARCH_EVERY``-th id and null for others.
    """
    stages = Stages(spark, "fingerprints")
    found = stages.put(edited_likeness(spark.read.parquet(table_path(data_dir, "documents")), stages))
    sizes = found.groupBy("high", "low").agg(F.count(F.lit(1)).alias("size")).withColumnsRenamed(
        {"high": "near_high", "low": "near_low"})
    near = neighbours(found.filter(F.col("doc_id") % SEARCH_EVERY == 0), found).join(
        sizes.hint("merge"), ["near_high", "near_low"]).groupBy("high", "low").agg(F.sum("size").alias("n_near"))
    return found.join(near.hint("merge"), ["high", "low"], "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text("high", "low").alias("fingerprint"),
        as_text("edited_high", "edited_low").alias("edited_fingerprint"),
        likeness("high", "low", "edited_high", "edited_low").alias("near_edited"),
        likeness("high", "low", "next_high", "next_low").alias("near_next"),
        F.when(F.col("doc_id") % SEARCH_EVERY == 0, F.col("n_near")).alias("n_near"))
