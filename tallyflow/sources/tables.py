"""Reading the named input tables of a tables folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table as a DataFrame; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
