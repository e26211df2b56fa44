"""Training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
documents that hold benchmark passages go, personal data get pseudonyms, and the
rest gets rates that bring its domains to their target shares. Each stage works on
everything that the stage before it kept, and passes on all columns.

A null text counts as empty; such documents are clean, and no copies of each
other. Of rows that repeat id and text one stays. An empty table gives an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import decontamination, mixing, near_duplicates, pseudonyms, toxicity
from ledgerwatch.plans.tables import table_path
from ledgerwatch.session import Stages, bound_batches


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    bound_batches(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.fit_toxicity(docs, labels)
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id in each group of near duplicates; rows that repeat one go too."""
    bound_batches(spark)
    kept = near_duplicates.near_duplicate_groups(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark passage is found."""
    bound_batches(spark)
    for blocks in decontamination.fit_blocks(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))):
        docs = docs.filter(F.size(decontamination.benchmark_matches(F.col("text"), blocks)) == 0)
    return docs


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data; ``n_chars`` follows the new text."""
    bound_batches(spark)
    changed = docs.withColumn("text", pseudonyms.pseudonymised(F.col("text"), pseudonyms.pseudonym_key(spark))["text"])
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix uses, with their ``tokens, domain, rate, copies``, which replace columns of these names."""
    bound_batches(spark)
    known = mixing.language_and_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    added = ["tokens", "domain", "rate", "copies"]
    mix = mixing.mix_documents(packed, known, mixing.TARGETS, keep=["doc_id", "document"]).filter("copies > 0")
    return mix.select(*(F.col("document")[c].alias(c) for c in docs.columns if c not in added), *added)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("personal data", with_pseudonyms),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written and read again."""
    stages = Stages(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stages.put(stage(spark, docs, sf_dir))
        stages.drop(keep_last=1)
    return docs
