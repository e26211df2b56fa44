"""Lines of several CSV files in file order."""

from __future__ import annotations

from ledgerwatch.sources.history import paysim_ingest, read_history_csv


def test_reads_files_in_order(spark, tmp_path):
    head = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
    line = lambda k: f"{k},PAYMENT,{k}.50,C{k},100,50,M{k},0,0,0,0"
    first, second = [head, *map(line, range(5000))], [head, *map(line, range(5000, 5010)), "7,SHORT"]
    (tmp_path / "a.csv").write_text("\n".join(first) + "\n")
    (tmp_path / "b.csv").write_text("\n".join(second) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")  # several blocks a file
    try:
        rows = sorted((r.line_no, r.step) for r in read_history_csv(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == list(enumerate(x.split(",")[0] for x in first + second))
    parsed = {r.seq: r.amount for r in paysim_ingest(read_history_csv(spark, str(tmp_path))).collect()}
    assert len(parsed) == 5010 and parsed[1] == 0.5 and parsed[5002] == 5000.5
