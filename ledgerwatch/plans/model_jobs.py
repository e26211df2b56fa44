"""Jobs over the labelled history: ingest, training data, the three models, scoring."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.models import bundle as bundles
from ledgerwatch.models import forests, isolation
from ledgerwatch.models.training import class_weights as weights_of
from ledgerwatch.models.training import stratified_split as split_of
from ledgerwatch.models.training import training_table as table_of
from ledgerwatch.models.training import with_features_array
from ledgerwatch.operators import feeds
from ledgerwatch.operators.ensemble import with_decision, with_reason
from ledgerwatch.operators.features import with_features
from ledgerwatch.operators.io import modified
from ledgerwatch.operators.metrics import average_precision, roc_auc, threshold_metrics
from ledgerwatch.plans import tables
from ledgerwatch.session import work_dir
from ledgerwatch.sources import history as hist

HISTORY_SKIP_ROWS = 1000
HISTORY_MAX_ROWS = 5000


def paysim_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.paysim_ingest(tables.history(spark, data_dir))


def history_row_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.history_row_range(tables.history(spark, data_dir), HISTORY_SKIP_ROWS, HISTORY_MAX_ROWS)


def publish_history_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish parsed history lines as keyed JSON messages to a message folder."""
    return feeds.publish_messages(spark, paysim_ingest(spark, data_dir), work_dir(spark, "history_topic"))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table for reuse; return it."""
    out = work_dir(spark, "training_table")
    table_of(tables.history(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_of(table_of(tables.history(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select("seq", "label", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return weights_of(_split(spark, data_dir).filter(F.col("split") == "train"))


class Fitted:
    """The models of one data folder, each fitted when first asked for and kept on the shared root."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.path = work_dir(spark, "models")
        with_features_array(_split(spark, data_dir)).write.parquet(f"{self.path}/split")
        self.split = spark.read.parquet(f"{self.path}/split")
        self.train = self.split.filter(F.col("split") == "train")

    @cached_property
    def forest(self):
        return forests.fit_forest(self.train, weights_of(self.train))

    @cached_property
    def boosted(self):
        return forests.fit_boosted(self.train, weights_of(self.train))

    @cached_property
    def isolation(self) -> DataFrame:
        """The isolation forest's nodes."""
        isolation.fit(self.train.select("seq", "features")).write.parquet(f"{self.path}/isolation_nodes")
        return self.spark.read.parquet(f"{self.path}/isolation_nodes")

    @cached_property
    def anomaly_cut(self) -> float:
        return isolation.anomaly_cut(isolation.score(self.spark, self.isolation, self.train.select("seq", "features")))

    @cached_property
    def bundle(self) -> bundles.ModelBundle:
        """All models together, saved under ``path``."""
        bundle = bundles.ModelBundle(self.forest, self.boosted, self.isolation, self.anomaly_cut)
        bundles.save(self.spark, bundle, f"{self.path}/bundle")
        return bundle


_FITTED: dict[tuple[str, str, int], Fitted] = {}


def fit_all(spark: SparkSession, data_dir: str) -> Fitted:
    """The models of a data folder, fitted once per session and state of its history."""
    key = (spark.sparkContext.applicationId, data_dir, modified(spark, tables.table_path(data_dir, "history_rows")))
    if key not in _FITTED:
        _FITTED[key] = Fitted(spark, data_dir)
    return _FITTED[key]


def _test_rows(f: Fitted) -> DataFrame:
    return f.split.filter(F.col("split") == "test")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fit_all(spark, data_dir)
    return forests.fraud_probability(f.forest, _test_rows(f), "rf_score").select("seq", "label", "rf_score")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fit_all(spark, data_dir)
    return forests.fraud_probability(f.boosted, _test_rows(f), "xgb_score").select(
        "seq", "label", "xgb_score")


def train_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fit_all(spark, data_dir)
    return isolation.score(spark, f.isolation, f.split.select("seq", "features")).select(
        "seq", "anomaly_score")


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fit_all(spark, data_dir)
    scored = isolation.score(spark, f.isolation, f.split.select("seq", "features"))
    return scored.select("seq", "anomaly_score", (F.col("anomaly_score") > F.lit(f.anomaly_cut))
                         .alias("iso_flag"))


def model_scorer(spark: SparkSession, bundle: bundles.ModelBundle):
    """A scorer adding the three votes to rows that carry a ``features`` array."""
    def scorer(rows: DataFrame) -> DataFrame:
        rf = forests.fraud_probability(bundle.forest, rows, "_rf")
        both = forests.fraud_probability(bundle.boosted, rf, "_xgb")
        iso = isolation.score(spark, bundle.isolation, both, out="_anomaly")
        return iso.withColumns({
            "rf_score": F.round("_rf", 4), "xgb_score": F.round("_xgb", 4),
            "iso_flag": F.col("_anomaly") > F.lit(bundle.anomaly_cut),
        }).drop("_rf", "_xgb", "_anomaly")
    return scorer


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid topic message with the fitted models; write and return the scores."""
    f = fit_all(spark, data_dir)
    rows = with_features(tables.valid(spark, data_dir))
    scored = with_reason(with_decision(model_scorer(spark, f.bundle)(rows)))
    out = work_dir(spark, "scores")
    scored.select("kafka_partition", "kafka_offset", "transaction_id", "rf_score", "xgb_score", "iso_flag",
                  "is_fraud_predicted", "confidence", "reason").write.parquet(out)
    return spark.read.parquet(out)


def _held_out_votes(spark: SparkSession, f: Fitted) -> DataFrame:
    test = _test_rows(f)
    rf = forests.fraud_probability(f.forest, test, "score").select(
        F.lit("random_forest").alias("model"), "label", "score")
    xgb = forests.fraud_probability(f.boosted, test, "score").select(
        F.lit("xgboost").alias("model"), "label", "score")
    probs = rf.unionByName(xgb).withColumn("pred", (F.col("score") >= 0.5).cast("int"))
    iso = isolation.score(spark, f.isolation, test.select("seq", "label", "features")).select(
        F.lit("isolation_forest").alias("model"), "label", F.lit(None).cast("double").alias("score"),
        (F.col("anomaly_score") > F.lit(f.anomaly_cut)).cast("int").alias("pred"))
    return probs.unionByName(iso)


def train_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and evaluate the three models on the held-out rows; write the metrics."""
    f = fit_all(spark, data_dir)
    _ = f.bundle  # saves them
    votes = _held_out_votes(spark, f).persist()
    metrics = (threshold_metrics(votes).drop("threshold")
               .join(roc_auc(votes).select("model", "roc_auc"), "model", "left")
               .join(average_precision(votes), "model", "left"))
    metrics.write.parquet(f"{f.path}/metrics")
    votes.unpersist()
    return spark.read.parquet(f"{f.path}/metrics").select(
        "model", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "roc_auc", "pr_auc")


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved bundle and check it scores the held-out rows as the fitted models do."""
    f = fit_all(spark, data_dir)
    fitted = f.bundle
    loaded = bundles.load(spark, f"{f.path}/bundle")
    test = _test_rows(f).select("seq", "label", "features")
    before = model_scorer(spark, fitted)(test).select("seq", "rf_score", "xgb_score", "iso_flag")
    after = model_scorer(spark, loaded)(test).select(
        "seq", *[F.col(c).alias(f"{c}_loaded") for c in ("rf_score", "xgb_score", "iso_flag")])
    same = before.join(after, "seq")
    return same.agg(
        F.lit(f"{f.path}/bundle").alias("path"),
        F.count(F.lit(1)).alias("rows_scored"),
        F.count_if(F.col("rf_score") != F.col("rf_score_loaded")).alias("random_forest_diffs"),
        F.count_if(F.col("xgb_score") != F.col("xgb_score_loaded")).alias("xgboost_diffs"),
        F.count_if(F.col("iso_flag") != F.col("iso_flag_loaded")).alias("isolation_forest_diffs"))
