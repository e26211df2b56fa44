"""Jobs over the stores: merges, exports and dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import audit, reports, store
from ledgerwatch.operators.ensemble import flag_transactions
from ledgerwatch.operators.metrics import (
    average_precision, classification_report, roc_auc, threshold_metrics, votes_from_alerts,
)
from ledgerwatch.plans import tables
from ledgerwatch.plans.consumer import StorePaths, seed_stores
from ledgerwatch.session import work_dir
from ledgerwatch.sources.stores import EDGE_SCHEMA


def _tx(spark, d):
    return tables.store(spark, d, "tx_store")


def _alerts(spark, d):
    return tables.store(spark, d, "alert_store")


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.summary_stats(_tx(spark, data_dir), _alerts(spark, data_dir))


def pattern_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pattern_breakdown(_alerts(spark, data_dir))


def alerts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_over_time(_alerts(spark, data_dir), _tx(spark, data_dir))


def volume_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_over_time(_tx(spark, data_dir))


def volume_alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_alert_timeline(_tx(spark, data_dir), _alerts(spark, data_dir))


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_performance(_alerts(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_alerts(_alerts(spark, data_dir))


def graph_confirmed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.graph_confirmed_alerts(_alerts(spark, data_dir))


def last_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.last_scan(tables.store(spark, data_dir, "scan_runs"))


def alert_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alert_bands(_alerts(spark, data_dir))


def report_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_snapshot(_tx(spark, data_dir), _alerts(spark, data_dir),
                                   tables.store(spark, data_dir, "scan_runs"))


def threshold_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_metrics(votes_from_alerts(_alerts(spark, data_dir)))


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(votes_from_alerts(_alerts(spark, data_dir)))


def average_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_precision(votes_from_alerts(_alerts(spark, data_dir)))


def classification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(votes_from_alerts(_alerts(spark, data_dir)))


def audit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal exports of transactions and matching alerts; returns the alerts export."""
    return store.audit_export(spark, _tx(spark, data_dir), _alerts(spark, data_dir),
                              work_dir(spark, "audit_export"))


def _deployment(spark: SparkSession, data_dir: str, name: str) -> StorePaths:
    paths = StorePaths(work_dir(spark, name))
    seed_stores(spark, paths, tx=_tx(spark, data_dir), alerts=_alerts(spark, data_dir),
                edges=tables.store(spark, data_dir, "sent_edges"),
                scan_log=tables.store(spark, data_dir, "scan_runs"))
    return paths


def write_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned topic into a copy of the transaction store; return the store."""
    paths = _deployment(spark, data_dir, "write_transactions")
    store.merge_transactions(spark, paths.transactions, tables.valid(spark, data_dir))
    return spark.read.parquet(paths.transactions)


def write_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one edge per new transaction, flagged by label, to a copy of the graph."""
    paths = _deployment(spark, data_dir, "write_graph")
    store.merge_graph(spark, paths.edges, paths.accounts, flag_transactions(tables.valid(spark, data_dir)))
    return spark.read.schema(EDGE_SCHEMA).parquet(paths.edges)


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every disagreement between the topic, the transaction store, the alert store and the account graph."""
    return audit.reconcile(tables.valid(spark, data_dir), _tx(spark, data_dir), _alerts(spark, data_dir),
                           tables.store(spark, data_dir, "sent_edges"))


def detection_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much labelled fraud of the topic the stored alerts caught, by pattern."""
    return audit.detection_recall(tables.valid(spark, data_dir), _tx(spark, data_dir), _alerts(spark, data_dir))


# Reference statements of the store reports in plain SQL over tables named
# tx_store, alert_store and scan_runs; the tests compare the jobs with them.
SUMMARY_STATS_SQL = """
WITH n AS (SELECT max(created_at) AS now FROM tx_store)
SELECT (SELECT count(*) FROM tx_store) AS total_transactions,
       (SELECT count(*) FROM alert_store) AS total_alerts,
       round((SELECT count(*) FROM alert_store) * 100.0
             / greatest((SELECT count(*) FROM tx_store), 1), 3) AS fraud_rate_pct,
       (SELECT count(*) FROM alert_store, n WHERE created_at >= now - INTERVAL 1 HOUR) AS alerts_last_hour,
       (SELECT count(*) FROM alert_store, n WHERE created_at >= now - INTERVAL 1 MINUTE) AS alerts_last_minute,
       (SELECT count(*) FROM tx_store, n WHERE created_at >= now - INTERVAL 1 MINUTE) AS tx_per_minute
"""

PATTERN_BREAKDOWN_SQL = """
SELECT coalesce(fraud_pattern, 'unknown') AS pattern, count(*) AS count,
       avg(confidence) AS avg_confidence,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS total_amount
FROM alert_store GROUP BY 1
"""

VOLUME_OVER_TIME_SQL = """
WITH n AS (SELECT max(created_at) AS now FROM tx_store)
SELECT strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:00') AS bucket, count(*) AS tx_count
FROM tx_store, n WHERE created_at >= now - INTERVAL 6 HOUR GROUP BY 1
"""

ALERTS_OVER_TIME_SQL = """
WITH n AS (SELECT max(created_at) AS now FROM tx_store)
SELECT strftime(timezone('UTC', created_at), '%Y-%m-%dT%H:%M:00') AS bucket, count(*) AS alert_count
FROM alert_store, n WHERE created_at >= now - INTERVAL 6 HOUR GROUP BY 1
"""

MODEL_PERFORMANCE_SQL = """
SELECT avg(rf_score) AS avg_rf_score, avg(xgb_score) AS avg_xgb_score, avg(confidence) AS avg_confidence,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE iso_flag) END AS iso_flags,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_fraud_label) END AS true_positives,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT is_fraud_label) END AS false_positives,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_fraud_label IS NULL) END AS unlabeled,
       count(*) AS total
FROM alert_store
"""

RECENT_ALERTS_SQL = """
SELECT transaction_id, timestamp, sender_id, receiver_id, amount, confidence, reason, rf_score, xgb_score,
       iso_flag, fraud_pattern, graph_pattern, created_at
FROM alert_store ORDER BY created_at DESC, transaction_id LIMIT 20
"""

LAST_SCAN_SQL = """
SELECT * FROM scan_runs ORDER BY scanned_at DESC, scan_id DESC LIMIT 1
"""

ALERT_BANDS_SQL = """
SELECT transaction_id, confidence,
       CASE WHEN confidence >= 0.8 THEN 'high' WHEN confidence >= 0.5 THEN 'medium' ELSE 'low' END
         AS confidence_band,
       coalesce(fraud_pattern, 'unknown') AS pattern, substring(sender_id, 1, 10) AS sender_short, amount
FROM alert_store
"""

GRAPH_CONFIRMED_ALERTS_SQL = """
SELECT transaction_id, sender_id, receiver_id, amount, confidence, fraud_pattern, graph_pattern, created_at,
       (SELECT count(*) FROM alert_store WHERE graph_pattern IS NOT NULL) AS confirmed_total
FROM alert_store WHERE graph_pattern IS NOT NULL
ORDER BY created_at DESC, transaction_id LIMIT 50
"""
