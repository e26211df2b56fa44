"""Rescanning the growing graph whenever new edges arrive.

A stream over the edge store triggers at most once a minute; each micro-batch
that brings new edges runs every detector over the whole stored graph,
confirms alerts with the findings and appends a scan-log row. Idle minutes
trigger nothing, and on-demand scans use the same function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.plans.consumer import StorePaths
from ledgerwatch.sources.stores import EDGE_SCHEMA


def run_graph_scan_stream(spark: SparkSession, paths: StorePaths, checkpoint: str, scan,
                          interval: str = "60 seconds", once: bool = True) -> None:
    """``scan(spark, paths)`` runs per micro-batch of new edges."""
    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count():
            scan(spark, paths)

    writer = (spark.readStream.schema(EDGE_SCHEMA).parquet(paths.edges).writeStream
              .foreachBatch(each).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    query = writer.start()
    if once:
        query.awaitTermination()
