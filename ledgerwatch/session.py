"""Session settings and shared working folders.

Jobs cut long lineages with ``DataFrame.checkpoint()`` and keep their stores
and models under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting. A machine-local temporary folder would be
lost with its executor, so nothing here falls back to one.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.query import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

CHECKPOINT_KEY = "spark.checkpoint.dir"
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_WAVES = 2  # tasks for each core in a step that updates a stream's state
CACHE_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Settings this library relies on; applied only where the session leaves them unset.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerwatch",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    ``extra`` overrides the defaults; anything already configured on the
    cluster (for example through spark-defaults) is left alone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def bound_batches(spark: SparkSession) -> None:
    """Let a Python task receive about ``BATCH_BYTES`` of rows at a time, unless the session has a bound of its own.

    Spark's default is 64 MB, of which a task holds several copies.
    """
    if BATCH_KEY not in spark.conf.getAll:
        spark.conf.set(BATCH_KEY, str(BATCH_BYTES))


def cached(df: DataFrame) -> DataFrame:
    """``df``, kept in memory or on disk in as many partitions as its size needs.

    ``persist()`` alone keeps one for each shuffle partition, and every later step, however
    small, then has as many tasks and files.
    """
    conf = df.sparkSession.conf
    before = conf.get(CACHE_KEY)
    conf.set(CACHE_KEY, "true")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(CACHE_KEY, before)


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream that keeps state, in no more partitions than its cores can use.

    Every batch opens and commits each partition of the state, however few records it has for
    it. A checkpoint keeps the number with which it began.
    """
    before = spark.conf.get(PARTITIONS_KEY)
    spark.conf.set(PARTITIONS_KEY, str(min(int(before), STATE_WAVES * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS_KEY, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stores and models."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the configured folder with the SparkContext for ``checkpoint()``."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if root and not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    ensure_checkpoint_dir(spark)
    return f"{checkpoint_root(spark)}/ledgerwatch/{name}-{uuid.uuid4().hex[:12]}"


class Stages:
    """Iteration tables written under the shared root, to cut long lineages.

    ``checkpoint()`` keeps the originating plan for statistics, which grows with
    every round of an iterative job; writing a round's result as a table and
    reading it back starts the next round from a plain file scan. Folders made
    here are removed by :meth:`drop` or :meth:`close`, never any other path.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self._made: list[str] = []
        self._n = 0

    def put(self, df):
        self._n += 1
        path = f"{self.root}/stage-{self._n:05d}"
        df.write.parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)  # known, so no job has to look for it

    def drop(self, keep_last: int = 2) -> None:
        """Remove older stage folders made by this object, keeping the newest ``keep_last``."""
        while len(self._made) > keep_last:
            self._remove(self._made.pop(0))

    def close(self) -> None:
        for path in self._made:
            self._remove(path)
        self._made = []

    def _remove(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
