"""Positions of rows in a global order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.session import Stages

_ROW_BITS = 33  # monotonically_increasing_id() keeps the partition above these bits


def numbered(rows: DataFrame, keys: list, stages: Stages) -> DataFrame:
    """A stored copy of ``rows`` with ``position``, 0 for the first row in the order of ``keys``.

    Spark deals the rows to sorted ranges; a table with one row for each range
    gives the ranges their first position. End ``keys`` with a column that tells
    rows apart, since equal rows stay in one range.
    """
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    stored = stages.put(ranged.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _ROW_BITS)
    sizes = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    return (stored.join(F.broadcast(starts), part == F.col("_part"))  # as many rows as there are partitions
            .withColumn("position", F.col("_start") + within).drop("_at", "_part", "_start"))
