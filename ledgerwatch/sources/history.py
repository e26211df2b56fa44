"""The labelled transaction history: lines of a PaySim-style CSV export.

Lines arrive as text columns with their position (``line_no``). Nothing is
inferred: each value is checked against a plain pattern and cast explicitly,
and lines that fail are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.columns import TYPE_CODES, is_plain_decimal
from ledgerwatch.functions.ordering import numbered
from ledgerwatch.functions.ranking import ranked
from ledgerwatch.session import Stages

HISTORY_TEXT_COLUMNS = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
                        "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"]

HISTORY_SCHEMA = T.StructType([T.StructField("line_no", T.LongType())]
                              + [T.StructField(c, T.StringType()) for c in HISTORY_TEXT_COLUMNS])

PAYSIM_COLUMNS = ["seq", "transaction_id", "step", "type", "amount", "sender_id",
                  "sender_balance_before", "sender_balance_after", "receiver_id",
                  "receiver_balance_before", "receiver_balance_after", "is_fraud",
                  "is_flagged_fraud", "source"]

MONEY_TEXT = {"amount": "amount", "oldbalanceOrg": "sender_balance_before",
              "newbalanceOrig": "sender_balance_after", "oldbalanceDest": "receiver_balance_before",
              "newbalanceDest": "receiver_balance_after"}


def read_history_lines(spark: SparkSession, path: str) -> DataFrame:
    """History lines stored as a table of text columns keyed by ``line_no``."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """History lines straight from CSV files, every column as text.

    ``line_no`` follows file order: file path, then position within the file.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in HISTORY_TEXT_COLUMNS])
    lines = spark.read.schema(text_schema).option("header", "false").option("mode", "PERMISSIVE").csv(path)
    # A file is read in blocks, and a block's lines in order.
    lines = lines.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_line"))
    ordered = numbered(lines, ["_file", "_block", "_line"], Stages(spark, "history-lines"))
    return ordered.select(F.col("position").alias("line_no"), *HISTORY_TEXT_COLUMNS)


def _parsed_checks() -> Column:
    ok = F.col("step").rlike(r"^[+-]?[0-9]+$") & F.col("step").try_cast("int").isNotNull()
    for text in MONEY_TEXT:
        ok = ok & is_plain_decimal(F.col(text))
    ok = ok & F.col("isFraud").isin("0", "1") & F.col("isFlaggedFraud").isin("0", "1")
    ok = ok & F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull() & F.col("type").isNotNull()
    return F.coalesce(ok, F.lit(False))


def paysim_ingest(lines: DataFrame, type_expr: Column | None = None) -> DataFrame:
    """Lines that parse, as typed transactions with ids derived from the line number."""
    type_col = type_expr if type_expr is not None else F.lower(F.col("type"))
    return lines.filter(_parsed_checks()).select(
        F.col("line_no").alias("seq"),
        F.concat(F.lit("paysim-"), F.col("line_no").cast("string")).alias("transaction_id"),
        F.col("step").cast("int").alias("step"),
        type_col.alias("type"),
        F.col("amount").cast("double").alias("amount"),
        F.col("nameOrig").alias("sender_id"),
        F.col("oldbalanceOrg").cast("double").alias("sender_balance_before"),
        F.col("newbalanceOrig").cast("double").alias("sender_balance_after"),
        F.col("nameDest").alias("receiver_id"),
        F.col("oldbalanceDest").cast("double").alias("receiver_balance_before"),
        F.col("newbalanceDest").cast("double").alias("receiver_balance_after"),
        (F.col("isFraud") == "1").alias("is_fraud"),
        (F.col("isFlaggedFraud") == "1").alias("is_flagged_fraud"),
        F.lit("paysim").alias("source"),
    )


def history_row_range(lines: DataFrame, skip_rows: int = 0, max_rows: int | None = None) -> DataFrame:
    """Parsed lines whose raw position (from 0, malformed lines counted) is in the window."""
    numbered = ranked(lines, F.col("line_no"), [], name="_line_pos")
    keep = F.col("_line_pos") >= skip_rows
    if max_rows is not None:
        keep = keep & (F.col("_line_pos") < skip_rows + max_rows)
    return paysim_ingest(numbered.filter(keep).drop("_line_pos"))


def model_type(text: Column) -> Column:
    """Type text as the models know it: lower case with spaces as underscores."""
    return F.regexp_replace(F.lower(text), " ", "_")


def training_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines whose type is one the models know and whose amount is not negative."""
    parsed = paysim_ingest(lines, type_expr=model_type(F.col("type")))
    return parsed.filter(F.col("type").isin(*TYPE_CODES) & (F.col("amount") >= 0))
