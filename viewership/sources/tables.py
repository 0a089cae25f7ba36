"""Read landed Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewership import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under ``root``, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def loads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playlist_loads")


def edge_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "edge_requests")


def poll_targets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poll_targets")


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poll_responses")


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "count_history")


def latest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "latest_values")


def required(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "required_series")


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "runs")
