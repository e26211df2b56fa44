"""Model evaluation over a table of labels and scores.

Input is long-form: ``model``, ``label`` (0/1), ``score`` (probability, may be
null when the model only votes) and ``pred`` (0/1). Curves need cumulative
counts over scores in descending order; instead of one window over all
scores, scores are cut into fixed ranges whose totals give each range its
offset, and cumulative sums run inside a range only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SCORE_RANGES = 1024


def votes_from_alerts(alerts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Long-form labelled votes of the three stored models."""
    labelled = alerts.filter(F.col("is_fraud_label").isNotNull()).withColumn(
        "label", F.col("is_fraud_label").cast("int"))
    rf = labelled.filter(F.col("rf_score").isNotNull()).select(
        F.lit("random_forest").alias("model"), "label", F.col("rf_score").alias("score"))
    xgb = labelled.filter(F.col("xgb_score").isNotNull()).select(
        F.lit("xgboost").alias("model"), "label", F.col("xgb_score").alias("score"))
    scored = rf.unionByName(xgb).withColumn("pred", (F.col("score") >= threshold).cast("int"))
    iso = labelled.select(F.lit("isolation_forest").alias("model"), "label",
                          F.lit(None).cast("double").alias("score"),
                          F.col("iso_flag").eqNullSafe(True).cast("int").alias("pred"))
    return scored.unionByName(iso)


def confusion(votes: DataFrame) -> DataFrame:
    y, p = F.col("label"), F.col("pred")
    return votes.groupBy("model").agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def threshold_metrics(votes: DataFrame, threshold: float = 0.5) -> DataFrame:
    c = confusion(votes)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    df = c.withColumns({"_p": precision, "_r": recall})
    f1 = _ratio(2 * F.col("_p") * F.col("_r"), F.col("_p") + F.col("_r"))
    return df.select("model", F.lit(float(threshold)).alias("threshold"), "tn", "fp", "fn", "tp",
                     F.round("_p", 4).alias("precision"), F.round("_r", 4).alias("recall"),
                     F.round(f1, 4).alias("f1"))


def score_curve(votes: DataFrame) -> DataFrame:
    """Per model and distinct score: positives, negatives, and cumulative counts.

    ``tp_cum``/``fp_cum`` count rows scoring at or above the score; ``neg_below``
    counts negatives scoring strictly below it.
    """
    scored = votes.filter(F.col("score").isNotNull())
    per_score = scored.groupBy("model", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    rng = F.least(F.greatest(F.floor(F.col("score") * SCORE_RANGES), F.lit(0)), F.lit(SCORE_RANGES))
    per_score = per_score.withColumn("_rng", rng.cast("int"))
    totals = per_score.groupBy("model", "_rng").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    above = Window.partitionBy("model").orderBy(F.desc("_rng")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("model", "_rng",
                            F.coalesce(F.sum("_p").over(above), F.lit(0)).alias("_p_above"),
                            F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_n_above"))
    inner = Window.partitionBy("model", "_rng").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_model = scored.groupBy("model").agg(F.count_if(F.col("label") == 0).alias("_neg_total"))
    # offsets has at most SCORE_RANGES + 1 rows per model.
    return (per_score.join(F.broadcast(offsets), ["model", "_rng"])
                     .join(F.broadcast(per_model), "model")
                     .withColumn("tp_cum", F.col("_p_above") + F.sum("pos").over(inner))
                     .withColumn("fp_cum", F.col("_n_above") + F.sum("neg").over(inner))
                     .withColumn("neg_below", F.col("_neg_total") - F.col("fp_cum"))
                     .select("model", "score", "pos", "neg", "tp_cum", "fp_cum", "neg_below"))


def roc_auc(votes: DataFrame) -> DataFrame:
    """Probability a random positive outscores a random negative, ties counting half."""
    curve = score_curve(votes)
    sums = curve.groupBy("model").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_num"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.round(F.col("_num") / (F.col("positives") * F.col("negatives")), 4))
    return sums.select("model", auc.alias("roc_auc"), F.col("positives").cast("bigint"),
                       F.col("negatives").cast("bigint"))


def average_precision(votes: DataFrame) -> DataFrame:
    """Sum over distinct scores of (recall step) x precision; not the trapezoid area."""
    curve = score_curve(votes)
    sums = curve.groupBy("model").agg(
        F.sum(F.col("pos") * F.col("tp_cum") / (F.col("tp_cum") + F.col("fp_cum"))).alias("_num"),
        F.sum("pos").alias("_pos"))
    ap = F.when(F.col("_pos") > 0, F.round(F.col("_num") / F.col("_pos"), 4))
    return sums.select("model", ap.alias("pr_auc"))


def classification_report(votes: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and the two means."""
    c = confusion(votes)
    normal_p = _ratio(F.col("tn"), F.col("tn") + F.col("fn"))
    normal_r = _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    fraud_p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    fraud_r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    df = c.withColumns({"np": normal_p, "nr": normal_r, "fp_": fraud_p, "fr": fraud_r,
                        "ns": F.col("tn") + F.col("fp"), "fs": F.col("tp") + F.col("fn")})
    df = df.withColumns({"nf": _ratio(2 * F.col("np") * F.col("nr"), F.col("np") + F.col("nr")),
                         "ff": _ratio(2 * F.col("fp_") * F.col("fr"), F.col("fp_") + F.col("fr")),
                         "all": F.col("ns") + F.col("fs")})

    def weighted(a, b):
        return _ratio(F.col(a) * F.col("ns") + F.col(b) * F.col("fs"), F.col("all"))

    rows = F.array(
        F.struct(F.lit("Normal").alias("row"), F.col("np").alias("precision"), F.col("nr").alias("recall"),
                 F.col("nf").alias("f1"), F.col("ns").alias("support"), F.lit(0).alias("o")),
        F.struct(F.lit("Fraud").alias("row"), F.col("fp_").alias("precision"), F.col("fr").alias("recall"),
                 F.col("ff").alias("f1"), F.col("fs").alias("support"), F.lit(1).alias("o")),
        F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 _ratio(F.col("tn") + F.col("tp"), F.col("all")).alias("f1"),
                 F.col("all").alias("support"), F.lit(2).alias("o")),
        F.struct(F.lit("macro avg").alias("row"), ((F.col("np") + F.col("fp_")) / 2).alias("precision"),
                 ((F.col("nr") + F.col("fr")) / 2).alias("recall"), ((F.col("nf") + F.col("ff")) / 2).alias("f1"),
                 F.col("all").alias("support"), F.lit(3).alias("o")),
        F.struct(F.lit("weighted avg").alias("row"), weighted("np", "fp_").alias("precision"),
                 weighted("nr", "fr").alias("recall"), weighted("nf", "ff").alias("f1"),
                 F.col("all").alias("support"), F.lit(4).alias("o")),
    )
    out = df.select("model", F.explode(rows).alias("r")).select("model", "r.*")
    return out.select("model", "row", F.round("precision", 4).alias("precision"),
                      F.round("recall", 4).alias("recall"), F.round("f1", 4).alias("f1"),
                      F.col("support").cast("bigint").alias("support")).orderBy("model", "row")
