"""Edges, accounts and the amount-weighted graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGE_COLUMNS = ["transaction_id", "src_id", "dst_id", "amount", "timestamp", "type", "flagged",
                "fraud_pattern", "source"]


def unique_edges(edges: DataFrame) -> DataFrame:
    """Redelivered copies collapse to one edge, flagged if any copy is."""
    keys = [c for c in EDGE_COLUMNS if c != "flagged"]
    return edges.groupBy(*keys).agg(F.bool_or("flagged").alias("flagged")).select(*EDGE_COLUMNS)


def usable_amount(amount: Column) -> Column:
    """The amount when it is a number (null and NaN left out)."""
    return F.when(~F.isnan(amount), amount)


def graph_accounts(edges: DataFrame) -> DataFrame:
    """Every account that sends or receives, with distinct transactions out and in."""
    out_side = edges.select(F.col("src_id").alias("account_id"), F.col("transaction_id").alias("out_id"),
                            F.lit(None).cast("string").alias("in_id"))
    in_side = edges.select(F.col("dst_id").alias("account_id"), F.lit(None).cast("string").alias("out_id"),
                           F.col("transaction_id").alias("in_id"))
    return out_side.union(in_side).groupBy("account_id").agg(
        F.count_distinct("out_id").alias("out_edges"), F.count_distinct("in_id").alias("in_edges"))


def weighted_pairs(edges: DataFrame) -> DataFrame:
    """One row per ordered account pair: summed usable amount and edge count."""
    return edges.groupBy("src_id", "dst_id").agg(
        F.coalesce(F.sum(usable_amount(F.col("amount"))), F.lit(0.0)).alias("weight"),
        F.count(F.lit(1)).alias("edge_count"))


def weighted_graph(edges: DataFrame) -> DataFrame:
    """Weighted pairs of the de-duplicated edges, with node and pair counts on each row."""
    pairs = weighted_pairs(unique_edges(edges))
    nodes = (pairs.select(F.col("src_id").alias("a")).union(pairs.select(F.col("dst_id").alias("a")))
             .agg(F.count_distinct("a").alias("node_count")))
    counts = nodes.crossJoin(pairs.agg(F.count(F.lit(1)).alias("pair_count")))
    return pairs.crossJoin(F.broadcast(counts))
