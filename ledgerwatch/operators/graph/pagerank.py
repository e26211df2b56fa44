"""Amount-weighted PageRank as an iterated join and grouped sum.

Link shares are computed once, hash-partitioned by sender and persisted, so
each iteration only shuffles the ranks and the (map-side combined) per-receiver
contributions. Ranks are written as a table every few iterations to keep the
plan short and to survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.graph.edges import usable_amount
from ledgerwatch.session import Stages


def pagerank(edges: DataFrame, damping: float = 0.85, iterations: int = 20,
             checkpoint_every: int = 5) -> DataFrame:
    """Unnormalised ranks: r'(b) = (1 - d) + d * sum r(a) * w(a,b) / out(a)."""
    base = 1.0 - damping
    stages = Stages(edges.sparkSession, "pagerank")
    pairs = edges.groupBy("src_id", "dst_id").agg(F.sum(usable_amount(F.col("amount"))).alias("w"))
    pairs = pairs.filter(F.col("w").isNotNull())
    out = pairs.groupBy("src_id").agg(F.sum("w").alias("out"))
    links = (pairs.join(out, "src_id").filter(F.col("out") > 0)
                  .select("src_id", "dst_id", (F.col("w") / F.col("out")).alias("share"))
                  .repartition("src_id").persist())
    accounts = (edges.select(F.col("src_id").alias("account_id"))
                .union(edges.select(F.col("dst_id").alias("account_id"))).distinct().persist())
    ranks = accounts.withColumn("pagerank_score", F.lit(base))
    for i in range(1, iterations + 1):
        contrib = (links.join(ranks.withColumnRenamed("account_id", "src_id"), "src_id")
                        .groupBy("dst_id").agg(F.sum(F.col("pagerank_score") * F.col("share")).alias("_in")))
        ranks = (accounts.join(contrib.withColumnRenamed("dst_id", "account_id"), "account_id", "left")
                         .select("account_id",
                                 (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)))
                                 .alias("pagerank_score")))
        if i % checkpoint_every == 0 or i == iterations:
            ranks = stages.put(ranks)
            stages.drop(keep_last=1)
    links.unpersist()
    accounts.unpersist()
    return ranks


def hub_accounts(ranks: DataFrame, top_n: int = 10) -> DataFrame:
    return (ranks.filter(F.col("pagerank_score") > 0)
                 .orderBy(F.desc("pagerank_score"), "account_id").limit(top_n)
                 .select(F.lit("hub").alias("pattern"), "account_id",
                         F.round("pagerank_score", 6).alias("pagerank_score")))
