"""Catalog tables over delimited text, loading them, and saving results as tables.

Tables are created with an explicit location so their files live on shared storage
chosen by the caller, not in the session's working directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_delimited_table(spark: SparkSession, name: str, columns_ddl: str, location: str, sep: str = "\t") -> None:
    """Drop ``name`` if it exists, then create it over ``sep``-delimited text at ``location``.

    Fields are not quoted or escaped and keep surrounding spaces; an empty field reads as NULL.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING csv "
        f"OPTIONS (sep {_sql_text(sep)}, quote '', escape '', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') "
        f"LOCATION {_sql_text(location)}"
    )


def load_overwrite(spark: SparkSession, name: str, source: str, sep: str = "\t") -> None:
    """Replace the contents of table ``name`` with the delimited files at ``source``, all at once.

    The rows are written to a new folder, ``_versions/<id>`` in the table's first one, and then
    the catalog points the table there. A load that fails leaves the old contents, and queries
    that still read them can finish; old folders stay in place. The source files are read with
    the table's schema and left in place; missing or unparsable fields become NULL.
    """
    schema = spark.table(name).schema
    rows = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(source)
    )
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    version = uuid.uuid4().hex
    location = _sql_text(f"{described.split('/_versions/')[0]}/_versions/{version}")
    # A second table over the new folder, so that the files are written as the table's own settings say.
    staged = f"{name}_{version}"
    spark.sql(f"CREATE TABLE {staged} LIKE {name} LOCATION {location}")
    try:
        rows.write.insertInto(staged, overwrite=True)
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    finally:
        spark.sql(f"DROP TABLE {staged}")
    spark.catalog.refreshTable(name)


def save_as_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Drop ``name`` if it exists, save ``df`` as a Parquet table at ``location``, return the table."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", overwrite: bool = False) -> None:
    """Write rows as unquoted ``sep``-delimited text lines, spaces kept, NULL as an empty field."""
    (
        df.write.mode("overwrite" if overwrite else "errorifexists")
        .option("sep", sep)
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
