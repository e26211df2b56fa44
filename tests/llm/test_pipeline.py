"""Each stage's decisions on stored documents, and the corpus as a whole."""

from __future__ import annotations

import corpus_pipeline
from ledgerwatch.llm.decontamination import contaminated


def test_stages_keep_columns_and_clean_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).persist()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    before, safe, single, clean, private = counts
    assert 0.8 * before < safe < before and 0.8 * safe < single < safe and 0.8 * single < clean < single and private == clean
    assert contaminated(docs, benchmark).count() == 0
    out = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert 0 < out.count() <= clean and out.filter("copies < 1").count() == 0


def test_corpus_holds_the_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.mixed(spark, docs, small_dir)
    assert out.columns == [*docs.columns, "tokens", "domain", "rate", "copies"]
    assert out.count() > 0 and out.select(docs.columns).exceptAll(docs).count() == 0


def corpus_folder(spark, small_dir, path, documents):
    """A data folder with these documents and the stored benchmark and labels."""
    documents.write.parquet(f"{path}/documents.parquet")
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_extra_columns_pass_through(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").drop("n_chars", "source")
    odd = spark.createDataFrame([(10**9, None, "en"), (10**9 + 1, "", "en"), (10**9 + 2, "long " * 50000, None)], docs.schema)
    docs = docs.union(odd).union(odd)
    for name in ("kept_id", "m", "domains", "component", "tokens", "document", "score"):
        docs = docs.withColumn(name, docs["doc_id"] * 2)
    out = corpus_pipeline.run(spark, corpus_folder(spark, small_dir, tmp_path, docs))
    assert out.columns == ["doc_id", "text", "lang", "kept_id", "m", "domains", "component", "document", "score",
                           "tokens", "domain", "rate", "copies"]
    assert out.count() > 50 and out.filter("m != 2 * doc_id or score != m or document != m").count() == 0
    assert out.groupBy("doc_id").count().filter("count > 1").count() == 0


def test_empty_table(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    assert corpus_pipeline.run(spark, corpus_folder(spark, small_dir, tmp_path, docs)).count() == 0
