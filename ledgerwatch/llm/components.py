"""Connected components of a link table, for groups of any size.

Links are moved in two alternating ways: a node's larger neighbours move to its
smallest neighbour, then its smaller neighbours do. A component becomes a star
around its smallest node after a few rounds, and the table never grows beyond
twice its size. Minima are combined before the shuffle and the joins split hot
nodes, so a node may have any number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import Stages


def _move_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    down = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = links.join(down, links.b == down.node, "left")
    return moved.select("a", F.coalesce("least", "b").alias("b"))


def _move_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = links.join(least, links.a == least.node).filter(F.col("b") != F.col("least")).select(
        F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct()


def components(links: DataFrame, stages: Stages) -> DataFrame:
    """``(node, component)`` of every node in ``links (a, b)``; the component is its smallest node.

    Rows with a null end or equal ends are ignored. ``stages`` keeps the rounds'
    tables; the caller closes it when the result is no longer read.
    """
    links = links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stages.put(links)
    while True:
        links = stages.put(_move_smaller(_move_larger(links)))
        # All stars: each member has one link, and none is a centre as well.
        roles = links.select("a", F.lit(1).alias("member"), F.lit(0).alias("centre")).union(
            links.select("b", F.lit(0), F.lit(1))).groupBy("a").agg(F.sum("member").alias("member"), F.max("centre").alias("centre"))
        if roles.filter("member + centre > 1").isEmpty():
            break
    own = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own)
