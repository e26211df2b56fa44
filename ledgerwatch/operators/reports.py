"""Dashboard reports over the stores.

Each report is one aggregate pass (conditional counts instead of repeated
scans). "Now" is the latest ``created_at`` in the transaction store, so a
report over a snapshot is reproducible; all window bounds are inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import minute_bucket


def _now(tx: DataFrame) -> DataFrame:
    return tx.agg(F.max("created_at").alias("_now"))


def summary_stats(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    now = _now(tx)
    tx_counts = tx.crossJoin(F.broadcast(now)).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("created_at") >= F.col("_now") - F.expr("INTERVAL 1 MINUTE")).alias("tx_per_minute"))
    al = alerts.crossJoin(F.broadcast(now)).agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(F.col("created_at") >= F.col("_now") - F.expr("INTERVAL 1 HOUR")).alias("alerts_last_hour"),
        F.count_if(F.col("created_at") >= F.col("_now") - F.expr("INTERVAL 1 MINUTE")).alias("alerts_last_minute"))
    return tx_counts.crossJoin(al).select(
        "total_transactions", "total_alerts",
        F.round(F.col("total_alerts") / F.greatest(F.col("total_transactions"), F.lit(1)) * 100.0, 3)
        .alias("fraud_rate_pct"),
        "alerts_last_hour", "alerts_last_minute", "tx_per_minute")


def pattern_breakdown(alerts: DataFrame) -> DataFrame:
    amount = F.col("amount")
    return (alerts.groupBy(F.coalesce("fraud_pattern", F.lit("unknown")).alias("pattern"))
                  .agg(F.count(F.lit(1)).alias("count"),
                       F.avg("confidence").alias("avg_confidence"),
                       F.sum(F.when(~F.isnan(amount), amount)).alias("total_amount"))
                  .orderBy(F.desc("count"), "pattern"))


def _per_minute(df: DataFrame, tx: DataFrame, hours: float, name: str) -> DataFrame:
    now = _now(tx)
    window_start = F.col("_now") - F.make_dt_interval(secs=F.lit(float(hours) * 3600.0))
    return (df.crossJoin(F.broadcast(now)).filter(F.col("created_at") >= window_start)
              .groupBy(minute_bucket(F.col("created_at")).alias("bucket"))
              .agg(F.count(F.lit(1)).alias(name)).orderBy("bucket"))


def alerts_over_time(alerts: DataFrame, tx: DataFrame, hours: float = 6) -> DataFrame:
    return _per_minute(alerts, tx, hours, "alert_count")


def volume_over_time(tx: DataFrame, hours: float = 6) -> DataFrame:
    return _per_minute(tx, tx, hours, "tx_count")


def volume_alert_timeline(tx: DataFrame, alerts: DataFrame, hours: float = 6) -> DataFrame:
    vol = volume_over_time(tx, hours)
    al = alerts_over_time(alerts, tx, hours)
    return (vol.join(al, "bucket", "left")
               .select("bucket", "tx_count", F.coalesce("alert_count", F.lit(0)).alias("alert_count"))
               .orderBy("bucket"))


def model_performance(alerts: DataFrame) -> DataFrame:
    lab = F.col("is_fraud_label")
    any_rows = F.count(F.lit(1)) > 0

    def when_any(c):
        return F.when(any_rows, c)

    return alerts.agg(
        F.avg("rf_score").alias("avg_rf_score"),
        F.avg("xgb_score").alias("avg_xgb_score"),
        F.avg("confidence").alias("avg_confidence"),
        when_any(F.count_if(F.col("iso_flag").eqNullSafe(True))).alias("iso_flags"),
        when_any(F.count_if(lab.eqNullSafe(True))).alias("true_positives"),
        when_any(F.count_if(lab.eqNullSafe(False))).alias("false_positives"),
        when_any(F.count_if(lab.isNull())).alias("unlabeled"),
        F.count(F.lit(1)).alias("total"))


RECENT_COLUMNS = ["transaction_id", "timestamp", "sender_id", "receiver_id", "amount", "confidence",
                  "reason", "rf_score", "xgb_score", "iso_flag", "fraud_pattern", "graph_pattern",
                  "created_at"]


def recent_alerts(alerts: DataFrame, limit: int = 20) -> DataFrame:
    """The newest alerts by ingest time (ties by id), without the label."""
    return alerts.orderBy(F.desc("created_at"), "transaction_id").limit(limit).select(*RECENT_COLUMNS)


CONFIRMED_COLUMNS = ["transaction_id", "sender_id", "receiver_id", "amount", "confidence",
                     "fraud_pattern", "graph_pattern", "created_at"]


def graph_confirmed_alerts(alerts: DataFrame, limit: int = 50) -> DataFrame:
    confirmed = alerts.filter(F.col("graph_pattern").isNotNull())
    total = confirmed.agg(F.count(F.lit(1)).alias("confirmed_total"))
    top = confirmed.orderBy(F.desc("created_at"), "transaction_id").limit(limit).select(*CONFIRMED_COLUMNS)
    return top.crossJoin(F.broadcast(total))


def last_scan(log: DataFrame) -> DataFrame:
    return log.orderBy(F.desc("scanned_at"), F.desc("scan_id")).limit(1)


def alert_bands(alerts: DataFrame) -> DataFrame:
    c = F.col("confidence")
    band = F.when(c >= 0.8, "high").when(c >= 0.5, "medium").otherwise("low")
    return alerts.select(
        "transaction_id", "confidence", band.alias("confidence_band"),
        F.coalesce("fraud_pattern", F.lit("unknown")).alias("pattern"),
        F.substring("sender_id", 1, 10).alias("sender_short"), "amount")


def report_snapshot(tx: DataFrame, alerts: DataFrame, log: DataFrame, hours: float = 6) -> DataFrame:
    """Every dashboard report bundled into one nested row, plus its JSON text.

    Lists are bounded: the per-minute series by ``hours``, the alert lists by
    their limits, the pattern list by the number of patterns.
    """
    def as_list(df: DataFrame, name: str, order: list[str]) -> DataFrame:
        return df.agg(F.array_sort(F.collect_list(F.struct(*order, *[c for c in df.columns
                                                                      if c not in order])))
                      .alias(name))

    summary = summary_stats(tx, alerts).select(F.struct("*").alias("summary"))
    perf = model_performance(alerts).select(F.struct("*").alias("model_performance"))
    patterns = as_list(pattern_breakdown(alerts).withColumn("_neg", -F.col("count")), "patterns",
                       ["_neg", "pattern"])
    patterns = patterns.select(F.transform("patterns", lambda x: x.dropFields("_neg")).alias("patterns"))
    a_time = as_list(alerts_over_time(alerts, tx, hours), "alerts_over_time", ["bucket"])
    v_time = as_list(volume_over_time(tx, hours), "volume_over_time", ["bucket"])
    recent = as_list(recent_alerts(alerts).withColumn("_k", F.struct(
        (-F.unix_micros("created_at")).alias("t"), "transaction_id")), "recent_alerts", ["_k"])
    recent = recent.select(F.transform("recent_alerts", lambda x: x.dropFields("_k")).alias("recent_alerts"))
    conf = graph_confirmed_alerts(alerts)
    conf_list = as_list(conf.drop("confirmed_total").withColumn("_k", F.struct(
        (-F.unix_micros("created_at")).alias("t"), "transaction_id")), "graph_confirmed", ["_k"])
    conf_list = conf_list.select(F.transform("graph_confirmed", lambda x: x.dropFields("_k")).alias("graph_confirmed"))
    conf_total = alerts.agg(F.count_if(F.col("graph_pattern").isNotNull()).alias("confirmed_total"))
    scan = log.orderBy(F.desc("scanned_at"), F.desc("scan_id")).limit(1).select(F.struct("*").alias("s"))
    scan = scan.agg(F.first("s", ignorenulls=True).alias("last_scan"))
    out = (summary.crossJoin(perf).crossJoin(patterns).crossJoin(a_time).crossJoin(v_time)
           .crossJoin(recent).crossJoin(conf_list).crossJoin(conf_total).crossJoin(scan))
    return out.withColumn("json", F.to_json(F.struct(*out.columns), {"ignoreNullFields": "false"}))


__all__ = ["summary_stats", "pattern_breakdown", "alerts_over_time", "volume_over_time",
           "volume_alert_timeline", "model_performance", "recent_alerts", "graph_confirmed_alerts",
           "last_scan", "alert_bands", "report_snapshot"]
