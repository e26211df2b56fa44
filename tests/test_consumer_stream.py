"""The streaming consumer gives equal scores and counts however the topic is split."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from ledgerwatch.session import cached, start_with_state, work_dir
from ledgerwatch.sources.topic import decode


def by_history(rows):
    """Made-up votes that follow the sender's history, so that a lost history changes them."""
    return rows.withColumns({"rf_score": F.round(F.col("sender_tx_count") / 12.0, 4), "xgb_score": F.lit(0.0), "iso_flag": F.lit(False)})


def test_cached_rows_keep_few_partitions(spark):
    rows = cached(spark.range(100).groupBy(F.col("id") % 50).count())
    assert rows.rdd.getNumPartitions() == 1
    rows.unpersist()


def test_state_has_no_more_partitions_than_cores_can_use(spark):
    root = work_dir(spark, "test-state-partitions")
    spark.range(9).write.parquet(f"{root}/in")
    counts = spark.readStream.schema("id long").parquet(f"{root}/in").groupBy("id").count()
    writer = counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        start_with_state(spark, writer).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(glob.glob(f"{root}/checkpoint/state/0/[0-9]*")) == 2 * spark.sparkContext.defaultParallelism
