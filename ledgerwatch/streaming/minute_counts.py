"""Per-minute transaction and alert counts kept current as the stores grow.

Both stores are read as append-only streams and counted per ingest minute in
streaming state. There is no watermark: a late row still updates its minute.
Each micro-batch's updated minutes are written under the batch id (a replayed
batch overwrites its own folder), and the newest update of each minute wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.functions.columns import minute_bucket
from ledgerwatch.operators.io import parquet_stream
from ledgerwatch.session import start_with_state
from ledgerwatch.sources.stores import ALERT_STORE_SCHEMA, TX_STORE_SCHEMA


def minute_count_stream(spark: SparkSession, tx_path: str, alerts_path: str) -> DataFrame:
    tx = parquet_stream(spark, tx_path, TX_STORE_SCHEMA).select(
        minute_bucket(F.col("created_at")).alias("bucket"), F.lit(1).alias("t"), F.lit(0).alias("a"))
    al = parquet_stream(spark, alerts_path, ALERT_STORE_SCHEMA).select(
        minute_bucket(F.col("created_at")).alias("bucket"), F.lit(0).alias("t"), F.lit(1).alias("a"))
    return tx.unionByName(al).groupBy("bucket").agg(
        F.sum("t").cast("bigint").alias("tx_count"), F.sum("a").cast("bigint").alias("alert_count"))


def run_minute_counts(spark: SparkSession, tx_path: str, alerts_path: str, out: str, checkpoint: str) -> None:
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}")

    writer = (minute_count_stream(spark, tx_path, alerts_path).writeStream.outputMode("update")
              .foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True))
    start_with_state(spark, writer).awaitTermination()


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    updates = spark.read.parquet(out)
    latest = Window.partitionBy("bucket").orderBy(F.desc("batch_id"))
    return (updates.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
                   .select("bucket", "tx_count", "alert_count").orderBy("bucket"))
