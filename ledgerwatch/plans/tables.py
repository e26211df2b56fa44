"""Reading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators.cleaning import split_valid
from ledgerwatch.sources.history import read_history_lines
from ledgerwatch.sources.stores import read_store
from ledgerwatch.sources.topic import decode, distinct_records, read_topic


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, "tx_messages"))


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(distinct_records(topic(spark, data_dir)))


def valid_and_rejected(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_valid(decoded(spark, data_dir))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_and_rejected(spark, data_dir)[0]


def store(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_store(spark, table_path(data_dir, name), name)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history_lines(spark, table_path(data_dir, "history_rows"))
