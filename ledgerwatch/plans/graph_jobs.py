"""Jobs over the account graph: detectors, findings, confirmations and the scan log."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import store
from ledgerwatch.operators.graph import communities, cycles, edges as edge_ops
from ledgerwatch.operators.graph.bursts import velocity_bursts
from ledgerwatch.operators.graph.findings import finding_transactions, graph_scan
from ledgerwatch.operators.graph.louvain import louvain
from ledgerwatch.operators.graph.pagerank import hub_accounts, pagerank
from ledgerwatch.plans import tables
from ledgerwatch.plans.consumer import StorePaths, seed_stores
from ledgerwatch.session import work_dir


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.store(spark, data_dir, "sent_edges")


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.unique_edges(_edges(spark, data_dir)).checkpoint()


def scan_time(edges: DataFrame) -> datetime:
    """The scan's "now": midnight after the latest timed edge, so a day's activity is complete."""
    seconds = edges.agg(F.unix_seconds(F.max("timestamp"))).first()[0]
    latest = datetime.now(timezone.utc) if seconds is None else datetime.fromtimestamp(seconds, timezone.utc)
    return latest.replace(hour=0, minute=0, second=0, microsecond=0) + timedelta(days=1)


def graph_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.graph_accounts(_edges(spark, data_dir))


def weighted_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted graph, checkpointed so later detectors reuse it."""
    return edge_ops.weighted_graph(_edges(spark, data_dir)).checkpoint()


def cycles_recent(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    snap = _snapshot(spark, data_dir)
    return cycles.detect_cycles(snap, since_hours=24.0, as_of=as_of or scan_time(snap))


def cycles_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cycles.detect_cycles(_snapshot(spark, data_dir), since_hours=None)


def cycles_unique(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    snap = _snapshot(spark, data_dir)
    return cycles.detect_cycles(snap, since_hours=24.0, as_of=as_of or scan_time(snap), one_per_loop=True)


def velocity_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_bursts(_snapshot(spark, data_dir))


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank(_snapshot(spark, data_dir))


def hub_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_accounts(pagerank(_snapshot(spark, data_dir)))


def linked_group_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modularity of the groups linked by flagged transfers."""
    snap = _snapshot(spark, data_dir)
    return communities.community_modularity(snap, communities.linked_groups(snap))


def linked_group_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring findings among the groups linked by flagged transfers."""
    snap = _snapshot(spark, data_dir)
    return communities.fraud_rings(snap, communities.linked_groups(snap))


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount-weighted Louvain communities of every account."""
    return _best_communities(_snapshot(spark, data_dir)).select("account_id", "community_id")


def _best_communities(snap: DataFrame) -> DataFrame:
    """Louvain's communities with their quality and that of linked groups, which they reach at least."""
    linked = communities.linked_groups(snap)
    known = communities.community_modularity(snap, linked).first().modularity
    found = louvain(snap)
    quality = communities.community_modularity(snap, found).first()
    if known is not None and quality.modularity < known:
        found = louvain(snap, start=linked)
        quality = communities.community_modularity(snap, found).first()
    return found.select("account_id", "community_id", F.lit(quality.community_count).cast("bigint").alias("community_count"),
                        F.lit(quality.modularity).cast("double").alias("modularity"), F.lit(known).cast("double").alias("linked_modularity"))


def louvain_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Louvain community of every account, with the modularity of these communities and of linked groups."""
    return _best_communities(_snapshot(spark, data_dir))


def louvain_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Louvain community with inner transfers, the most suspicious ones ranked."""
    snap = _snapshot(spark, data_dir)
    return communities.ranked_communities(snap, _best_communities(snap))


def _findings(snap: DataFrame) -> DataFrame:
    as_of = scan_time(snap)
    cyc = cycles.detect_cycles(snap, since_hours=24.0, as_of=as_of)
    rings = communities.fraud_rings(snap, communities.linked_groups(snap))
    bursts = velocity_bursts(snap)
    return finding_transactions(cyc, rings, bursts)


def finding_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _findings(_snapshot(spark, data_dir))


def _deployment(spark: SparkSession, data_dir: str, name: str) -> StorePaths:
    paths = StorePaths(work_dir(spark, name))
    seed_stores(spark, paths, tx=tables.store(spark, data_dir, "tx_store"),
                alerts=tables.store(spark, data_dir, "alert_store"), edges=_edges(spark, data_dir),
                scan_log=tables.store(spark, data_dir, "scan_runs"))
    return paths


def confirm_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill empty alert patterns in a copy of the alert store from this scan's findings."""
    paths = _deployment(spark, data_dir, "confirm_alerts")
    found = _findings(_snapshot(spark, data_dir)).checkpoint()
    return store.confirm_alerts(spark, paths.alerts, paths.confirmations, found, uuid.uuid4().hex)


def mark_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark found edges in a copy of the graph; return every edge row with its mark."""
    paths = _deployment(spark, data_dir, "mark_edges")
    found = _findings(_snapshot(spark, data_dir)).checkpoint()
    return store.mark_edges(spark, spark.read.parquet(paths.edges), paths.edge_marks, found,
                            uuid.uuid4().hex)


def scan_and_log(spark: SparkSession, paths: StorePaths, assignment: DataFrame | None = None,
                 as_of: datetime | None = None) -> DataFrame:
    """One full scan of a deployment's graph: confirm alerts, log counts; returns the log."""
    graph = spark.read.parquet(paths.edges)
    as_of = as_of or scan_time(graph)
    result = graph_scan(graph, as_of=as_of, assignment=assignment)
    found = finding_transactions(result.cycles, result.rings, result.bursts)
    store.confirm_alerts(spark, paths.alerts, paths.confirmations, found, uuid.uuid4().hex)
    return store.append_scan_log(spark, paths.scan_log, result.counts())


def write_scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan a copy of the graph and append one row to a copy of the scan log."""
    return scan_and_log(spark, _deployment(spark, data_dir, "write_scan_log"))


def graph_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four detectors over one snapshot, as one table of findings."""
    snap = _snapshot(spark, data_dir)
    r = graph_scan(snap, as_of=scan_time(snap))
    cols = ["pattern", "key", "size", "total_amount", "score", "accounts", "transaction_ids"]
    none_d = F.lit(None).cast("double")
    none_a = F.lit(None).cast("array<string>")
    c = r.cycles.select("pattern", F.array_join("transaction_ids", ",").alias("key"),
                        F.col("cycle_length").cast("bigint").alias("size"), "total_amount",
                        none_d.alias("score"), F.col("cycle_accounts").alias("accounts"), "transaction_ids")
    g = r.rings.select("pattern", F.col("community_id").alias("key"), F.col("member_count").alias("size"),
                       "total_amount", F.col("fraud_ratio").alias("score"),
                       F.col("sample_accounts").alias("accounts"), "transaction_ids")
    b = r.bursts.select("pattern", F.col("account_id").alias("key"), F.col("tx_count").alias("size"),
                        "total_amount", none_d.alias("score"), F.array("account_id").alias("accounts"),
                        "transaction_ids")
    h = r.hubs.select("pattern", F.col("account_id").alias("key"), F.lit(None).cast("bigint").alias("size"),
                      none_d.alias("total_amount"), F.col("pagerank_score").alias("score"),
                      F.array("account_id").alias("accounts"), none_a.alias("transaction_ids"))
    return c.select(*cols).unionByName(g.select(*cols)).unionByName(b.select(*cols)).unionByName(h.select(*cols))


# Reference statements in plain SQL over a table named sent_edges.
GRAPH_ACCOUNTS_SQL = """
SELECT account_id, count(DISTINCT out_id) AS out_edges, count(DISTINCT in_id) AS in_edges FROM (
  SELECT src_id AS account_id, transaction_id AS out_id, NULL AS in_id FROM sent_edges
  UNION ALL
  SELECT dst_id, NULL, transaction_id FROM sent_edges) GROUP BY account_id
"""

WEIGHTED_GRAPH_SQL = """
WITH e AS (SELECT DISTINCT transaction_id, src_id, dst_id, amount, timestamp, type, fraud_pattern, source
           FROM sent_edges),
p AS (SELECT src_id, dst_id, coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS weight,
             count(*) AS edge_count FROM e GROUP BY src_id, dst_id)
SELECT src_id, dst_id, weight, edge_count,
       (SELECT count(DISTINCT a) FROM (SELECT src_id AS a FROM p UNION ALL SELECT dst_id FROM p)) AS node_count,
       (SELECT count(*) FROM p) AS pair_count
FROM p
"""

VELOCITY_BURSTS_SQL = """
WITH e AS (SELECT DISTINCT transaction_id, src_id, dst_id, amount, timestamp, type, fraud_pattern, source
           FROM sent_edges WHERE timestamp IS NOT NULL),
l AS (SELECT src_id, max(timestamp) AS latest FROM e GROUP BY src_id),
w AS (SELECT e.* FROM e JOIN l USING (src_id)
      WHERE floor((epoch_us(latest) - epoch_us(timestamp)) / 60000000) <= 10)
SELECT 'burst' AS pattern, src_id AS account_id, count(*) AS tx_count, sum(amount) AS total_amount,
       list_sort(list(transaction_id)) AS transaction_ids, 10 AS window_minutes
FROM w GROUP BY src_id HAVING count(*) >= 20 ORDER BY tx_count DESC, account_id LIMIT 50
"""
