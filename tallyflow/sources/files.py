"""File sources and sinks: text lines, whole files, JSON lines and Parquet.

Thin, explicit wrappers where Spark needs the right options (whole-text reading,
partition discovery below a base path with string partition values, schema merging,
refusing to overwrite unless told to).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.session import ship_library


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(
    spark: SparkSession, paths: str | Iterable[str], recursive: bool = True, min_partitions: int | None = None
) -> DataFrame:
    """One row per line (``value``) of every file under ``paths``.

    Lines end at LF, CRLF or CR and a final break adds no empty line; large files are
    split across tasks by the session's split size. ``min_partitions`` spreads the lines
    over at least that many tasks (a round-robin shuffle) when the files give fewer splits.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(_paths(paths))
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def read_whole_files(spark: SparkSession, paths: str | Iterable[str], recursive: bool = True) -> DataFrame:
    """One row per file: ``file_path`` and its whole ``content``."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(_paths(paths), wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))


def read_json(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: T.StructType | str | None = None,
    base_path: str | None = None,
    drop_malformed: bool = False,
) -> DataFrame:
    """JSON lines, with an inferred schema (the union of all fields) or a declared one.

    ``base_path`` turns ``key=value`` directories below it into columns; declare those
    columns as strings in ``schema`` to keep values such as ``076`` as written.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    if drop_malformed:
        reader = reader.option("mode", "DROPMALFORMED")
    return reader.json(_paths(paths))


def read_parquet(
    spark: SparkSession,
    paths: str | Iterable[str],
    merge_schema: bool = False,
    base_path: str | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Parquet files; ``merge_schema`` reads files with differing columns under their union.

    Partition values found in ``key=value`` directories below ``base_path`` keep their
    text (``076`` stays ``076``) when ``schema`` declares them as strings.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    return reader.parquet(*_paths(paths))


def write_text(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a one-string-column DataFrame as text lines; refuses an existing folder by default."""
    df.write.mode("overwrite" if overwrite else "errorifexists").text(path)


def write_json(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write JSON lines (NULL fields are omitted by the writer; read back with a schema)."""
    df.write.mode("overwrite" if overwrite else "errorifexists").json(path)


def write_parquet(
    df: DataFrame, path: str, overwrite: bool = False, partition_by: Sequence[str] | None = None
) -> None:
    """Write Parquet, optionally partitioned into ``key=value`` directories."""
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def pair_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """Render (key, value) rows as ``(key,value)`` text lines."""
    return df.select(F.format_string("(%s,%s)", F.col(key), F.col(value)).alias("value"))


def foreach_rows(
    df: DataFrame,
    callback: Callable[[Row, object], str | None],
    outcomes: str | None = None,
    open_partition: Callable[[int], object] | None = None,
    close_partition: Callable[[object], None] | None = None,
) -> None:
    """Hand every row of ``df`` to ``callback(row, context)`` on the executors, for side effects.

    What the callback returns is written to the new Parquet folder ``outcomes`` (column
    ``outcome``; None adds no row). Spark commits a task's outcomes when the task is done, so a
    task that failed and ran again leaves each of them once, on any file system. The callback
    itself may see the rows of such a task again.

    ``open_partition(partition_id)`` (optional) returns a per-task context, for example an
    open connection, and ``close_partition(context)`` releases it; rows stream through one
    task at a time, never through the driver.
    """
    make = Row(*df.columns)

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = open_partition(TaskContext.get().partitionId()) if open_partition else None
        try:
            for batch in batches:
                found = [callback(make(*values), context) for values in zip(*[column.to_pylist() for column in batch.columns])]
                yield pa.RecordBatch.from_arrays([pa.array([x for x in found if x is not None], pa.string())], names=["outcome"])
        finally:
            if close_partition:
                close_partition(context)

    ship_library(df.sparkSession)
    done = df.mapInArrow(per_partition, "outcome string").write
    if outcomes is None:
        done.format("noop").mode("overwrite").save()
    else:
        done.parquet(outcomes)
