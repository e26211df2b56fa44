"""Audits of the stores against the topic: what was lost or altered, and how much fraud was caught."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.ordering import numbered
from ledgerwatch.operators.store import first_per_id
from ledgerwatch.session import Stages

POSITION = ["kafka_partition", "kafka_offset"]
COMPARED = ["type", "amount", "sender_id", "receiver_id"]


def due_messages(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Messages that arrived no later than the store's last write; none while the store is empty."""
    last = stored.agg(F.max("created_at").alias("_last"))  # one row
    return messages.join(F.broadcast(last), F.col("broker_time") <= F.col("_last"), "left_semi")


def _differs(name: str) -> Column:
    """Whether a stored value departs from its message; a stored null or NaN always does."""
    same = F.col(name) == F.col(f"sent_{name}")
    if name == "amount":
        same = same & ~F.isnan(name)
    return F.col("found") & ~F.coalesce(same, F.lit(False))


def reconcile(messages: DataFrame, stored: DataFrame, alerts: DataFrame, edges: DataFrame) -> DataFrame:
    """``transaction_id, issue, fields``: one row for each way in which a transaction's records disagree.

    * ``not_stored``, ``no_edge``: a due message's id is missing from the store or the graph;
    * ``no_message``: no message with its id stands at a stored row's topic position;
    * ``differs``: that message has other values, in the columns that ``fields`` names;
    * ``repeated_edge``: the graph holds several edges of the id;
    * ``alert_only``: an alert has no stored transaction.

    ``messages`` are valid transactions, one per topic position. Issues of stored rows that
    share an id are reported together. Rows without an id are compared as one
    transaction whose id is null.
    """
    key = ["transaction_id", *POSITION]
    sent = messages.select(*key, *(F.col(c).alias(f"sent_{c}") for c in COMPARED), F.lit(True).alias("found"))
    held = stored.select(*key, *COMPARED).join(sent, key, "left")
    # Each source marks its ids, so one aggregation by id compares all four tables in every direction.
    marks = [
        due_messages(messages, stored).select("transaction_id", F.lit(True).alias("due")),
        held.select("transaction_id", F.lit(True).alias("stored"), F.col("found").isNull().alias("astray"),
                    *(_differs(c).alias(f"differs_{c}") for c in COMPARED)),
        edges.select("transaction_id", F.lit(1).alias("edges")),
        alerts.select("transaction_id", F.lit(True).alias("alert")),
    ]
    all_marks = marks[0]
    for more in marks[1:]:
        all_marks = all_marks.unionByName(more, allowMissingColumns=True)
    flags = [c for c in all_marks.columns if c not in ("transaction_id", "edges")]
    ids = all_marks.groupBy("transaction_id").agg(
        *(F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in flags), F.coalesce(F.sum("edges"), F.lit(0)).alias("edges"))
    fields = F.concat_ws(",", *(F.when(F.col(f"differs_{c}"), F.lit(c)) for c in COMPARED))
    found = {"not_stored": F.col("due") & ~F.col("stored"), "no_edge": F.col("due") & (F.col("edges") == 0),
             "no_message": F.col("astray"), "differs": fields != "", "repeated_edge": F.col("edges") > 1,
             "alert_only": F.col("alert") & ~F.col("stored")}
    issues = F.array_compact(F.array(*(F.when(when, F.lit(issue)) for issue, when in found.items())))
    return ids.select("transaction_id", F.explode(issues).alias("issue"), fields.alias("fields")).withColumn(
        "fields", F.when(F.col("issue") == "differs", F.col("fields")))


def group_medians(rows: DataFrame, group: str, value: str, stages: Stages) -> DataFrame:
    """``group, median``: the exact median of each group's non-null values; the mean of the middle two for even counts.

    The values are ranked in one order over all tasks, so no group is gathered in a single one.
    """
    placed = numbered(rows.select(group, value).filter(F.col(value).isNotNull()), [F.col(group), F.col(value)], stages)
    spans = placed.groupBy(group).agg(F.min("position").alias("_first"), F.max("position").alias("_last"))
    middle = F.col("_first") + F.col("_last")
    return placed.join(spans.withColumnRenamed(group, "_group"), F.col(group).eqNullSafe(F.col("_group"))).filter(
        F.col("position").isin(F.floor(middle / 2), F.ceil(middle / 2))).groupBy(group).agg(F.avg(value).alias("median"))


def detection_recall(messages: DataFrame, stored: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per fraud pattern: labelled cases, how many were stored, alerted and confirmed, money missed and time to alert.

    Of due messages that share an id the first to arrive counts. Cases without a
    pattern are ``unknown``. Without an alert that has a known delay,
    ``median_delay_s`` is null.
    """
    stages = Stages(messages.sparkSession, "detection")
    cases = first_per_id(due_messages(messages, stored).select(
        "transaction_id", "event_time", "amount", "is_fraud", "fraud_pattern", "broker_time", *POSITION)).filter("is_fraud")
    known = stored.select("transaction_id").distinct().withColumn("stored", F.lit(True))
    raised = alerts.groupBy("transaction_id").agg(
        F.min("created_at").alias("alerted_at"), F.max(F.col("graph_pattern").isNotNull()).alias("confirmed"))
    delay = (F.unix_micros("alerted_at") - F.unix_micros("event_time")) / 1e6
    judged = stages.put(cases.join(known, "transaction_id", "left").join(raised, "transaction_id", "left").select(
        F.coalesce("fraud_pattern", F.lit("unknown")).alias("pattern"), "amount", "stored", "confirmed", delay.alias("delay")))
    alerted = F.col("confirmed").isNotNull()
    counts = judged.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("frauds"), F.count_if(F.col("stored").isNull()).alias("not_stored"),
        F.count_if(alerted).alias("alerted"), F.count_if("confirmed").alias("graph_confirmed"),
        F.coalesce(F.sum(F.when(~alerted, F.col("amount"))), F.lit(0.0)).alias("missed_amount"))
    result = stages.put(counts.join(group_medians(judged, "pattern", "delay", stages), "pattern", "left").select(
        "pattern", "frauds", "not_stored", "alerted", "graph_confirmed",
        F.round(F.col("alerted") / F.col("frauds"), 4).alias("recall"), "missed_amount", F.col("median").alias("median_delay_s")))
    stages.drop(keep_last=1)
    return result
