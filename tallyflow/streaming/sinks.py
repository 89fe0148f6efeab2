"""Replay-safe stream sinks.

A micro-batch may run twice (after a failure, or on restart from a checkpoint written
before its output was committed). Every sink here is idempotent per ``batch_id``:

- ``changelog``: each batch's rows go to the ``batch_id=<b>`` partition of a Parquet
  folder, replacing that partition if the batch is replayed.
- ``LatestRows``: the same for an update-mode aggregate, of which only the latest row of
  each key counts. Every few batches the current rows are written as a snapshot, so reading
  them takes the last snapshot and the few batches after it, however long the stream runs.
- ``jdbc_snapshots``: each batch's rows go to a staging table and from there, in one
  transaction, to the target, where they replace rows of the same ``batch_id``. So readers see
  a batch whole or not at all, and a replayed batch is repaired instead of duplicated.
- ``console``: prints the first rows of each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import folder_names, path_exists
from tallyflow.sources.jdbc import DERBY_DRIVER, quoted

BatchWriter = Callable[[DataFrame, int], None]


def write_batch(batch: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch to its ``batch_id`` partition, replacing it on replay."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def changelog(path: str, partition_by: Sequence[str] = ()) -> BatchWriter:
    """A ``foreachBatch`` function writing each batch to ``path`` idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path, partition_by)

    return write


def read_changelog(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by a changelog sink, with their ``batch_id``."""
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema + ", batch_id bigint")
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema + ", batch_id bigint")
    return reader.parquet(path)


def latest_rows(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current state of an update-mode output: per key, the values of its greatest ``batch_id``."""
    packed = F.struct(*[F.col(v) for v in values])
    latest = changes.groupBy(*keys).agg(F.max_by(packed, F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def stored_batches(spark: SparkSession, path: str) -> list[int]:
    """The batches that a changelog folder holds, in order."""
    return sorted(int(name[9:]) for name in folder_names(spark, path) if name.startswith("batch_id="))


@dataclass(frozen=True)
class LatestRows:
    """A table of the latest row of each key, kept as changes by batch and snapshots of all rows.

    After every ``every`` batches the current rows are written to ``_snapshots/<batch>`` in the
    output folder, which plain reads of the folder pass over. A snapshot counts once it is
    complete. Older batches and snapshots are left in place; nothing reads them any more.
    """

    schema: str
    keys: tuple[str, ...]
    every: int = 20

    def writer(self, path: str) -> BatchWriter:
        """A ``foreachBatch`` function for an update-mode aggregate."""

        def write(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, batch_id, path)
            if (batch_id + 1) % self.every == 0:
                self._snapshot(self.read(batch.sparkSession, path, batch_id), batch_id, path)

        return write

    def whole_writer(self, path: str) -> BatchWriter:
        """A ``foreachBatch`` function for a complete-mode aggregate: each batch is a snapshot."""
        return lambda batch, batch_id: self._snapshot(batch, batch_id, path)

    def _snapshot(self, rows: DataFrame, batch_id: int, path: str) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/_snapshots/{batch_id}")

    def _held(self, spark: SparkSession, path: str, until: int | None) -> tuple[int, list[int]]:
        """The last complete snapshot (-1: none) and the batches after it."""
        held = sorted((int(name) for name in folder_names(spark, f"{path}/_snapshots") if until is None or int(name) < until), reverse=True)
        last = next((n for n in held if path_exists(spark, f"{path}/_snapshots/{n}/_SUCCESS")), -1)
        return last, [b for b in stored_batches(spark, path) if b > last and (until is None or b <= until)]

    def _changes(self, spark: SparkSession, path: str, last: int, later: list[int]) -> DataFrame:
        schema = self.schema + ", batch_id bigint"
        changes = spark.createDataFrame([], schema)
        if later:
            changes = spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/batch_id={b}" for b in later])
        if last >= 0:
            snapshot = spark.read.schema(self.schema).parquet(f"{path}/_snapshots/{last}")
            changes = changes.unionByName(snapshot.withColumn("batch_id", F.lit(last).cast("bigint")))
        return changes

    def stored(self, spark: SparkSession, path: str, until: int | None = None) -> DataFrame:
        """All rows that ``read`` goes through, older ones of a key included, with their ``batch_id``."""
        return self._changes(spark, path, *self._held(spark, path, until))

    def read(self, spark: SparkSession, path: str, until: int | None = None) -> DataFrame:
        """The latest row of each key, up to batch ``until`` (then without that batch's own snapshot)."""
        last, later = self._held(spark, path, until)
        if last >= 0 and not later:
            return spark.read.schema(self.schema).parquet(f"{path}/_snapshots/{last}")
        changes = self._changes(spark, path, last, later)
        values = [name for name in changes.columns if name not in (*self.keys, "batch_id")]
        return latest_rows(changes, self.keys, values).select(*[name for name in changes.columns if name != "batch_id"])


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for name, value in properties.items():
        props.setProperty(name, value)
    if url.startswith("jdbc:derby:"):
        jvm.java.lang.Class.forName(DERBY_DRIVER)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def delete_batch_statement(spark: SparkSession, url: str, table: str) -> str:
    """SQL that removes the rows of one batch."""
    return f"DELETE FROM {table} WHERE {quoted(spark, url, 'batch_id')} = ?"


def move_batch(
    spark: SparkSession, url: str, table: str, staging: str, columns: Sequence[str], batch_id: int, properties: dict[str, str]
) -> None:
    """Put a staged batch into its table in place of that batch's rows, in one transaction.

    On an error the table stays as it was.
    """
    names = ", ".join(quoted(spark, url, name) for name in columns)
    connection = _connection(spark, url, properties)
    try:
        connection.setAutoCommit(False)
        try:
            delete = connection.prepareStatement(delete_batch_statement(spark, url, table))
            delete.setLong(1, batch_id)
            delete.executeUpdate()
            connection.prepareStatement(f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}").executeUpdate()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
    finally:
        connection.close()


def jdbc_snapshots(url: str, table: str, properties: dict | None = None) -> BatchWriter:
    """A ``foreachBatch`` function that adds each batch as ``(batch_id, ...)`` rows to a database table.

    The tasks insert the batch into ``<table>_staging``, which is emptied first; the database
    then moves it into ``table`` in one transaction. Text such as quotes is passed as bound
    parameters and stored intact. Both tables are created if they do not exist.
    """
    props = dict(properties or {})
    if url.startswith("jdbc:derby:"):
        props.setdefault("driver", DERBY_DRIVER)
    staging = f"{table}_staging"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), *batch.columns)
        rows.write.option("truncate", "true").jdbc(url, staging, mode="overwrite", properties=props)
        rows.limit(0).write.jdbc(url, table, mode="append", properties=props)
        move_batch(batch.sparkSession, url, table, staging, rows.columns, batch_id, props)

    return write


def console(num_rows: int = 10) -> BatchWriter:
    """A ``foreachBatch`` function printing the first ``num_rows`` rows of each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id} --------")
        batch.show(num_rows, truncate=False)

    return write
