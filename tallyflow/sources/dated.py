"""Parquet tables partitioned by date that change all at once.

Each load writes its rows to a folder of its own, ``loads/load=<n>/<date column>=<day>``, and
then a manifest that lists which loads hold each date's rows. Readers use the last complete
manifest. So a load that breaks off changes nothing that readers see, and files that a reader
is using stay in place. Only one load can run at a time; of two that run together, one fails.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyflow.session import folder_names, path_exists

NO_DATE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DatedTable:
    """A table in ``folder`` with the columns of the DDL ``schema``, partitioned by the date column ``date``."""

    folder: str
    schema: str
    date: str

    def _numbers(self, spark: SparkSession) -> list[int]:
        return sorted(map(int, folder_names(spark, f"{self.folder}/manifests")), reverse=True)

    def loads(self, spark: SparkSession) -> dict[str, list[int]]:
        """The loads that hold each day's rows. There are as many entries as days in the table."""
        for number in self._numbers(spark):
            path = f"{self.folder}/manifests/{number}"
            if path_exists(spark, f"{path}/_SUCCESS"):
                return {row["day"]: row["loads"] for row in spark.read.schema("day string, loads array<int>").json(path).collect()}
        return {}

    def next_load(self, spark: SparkSession) -> int:
        """A number that no load has used, whether it was finished or not."""
        used = [int(name[5:]) for name in folder_names(spark, f"{self.folder}/loads") if name.startswith("load=")]
        return max([0, *used, *self._numbers(spark)]) + 1

    def load_path(self, load: int) -> str:
        return f"{self.folder}/loads/load={load}"

    def write(self, rows: DataFrame, load: int) -> list[str]:
        """Write a load's rows, which nobody sees yet, and tell the days that it holds (``NO_DATE`` for null)."""
        rows.hint("rebalance", self.date).write.partitionBy(self.date).parquet(self.load_path(load))
        return [name.partition("=")[2] for name in folder_names(rows.sparkSession, self.load_path(load)) if "=" in name]

    def publish(self, spark: SparkSession, loads: dict[str, list[int]], load: int) -> None:
        """Make the table consist of these loads from now on."""
        rows = spark.createDataFrame(sorted(loads.items()), "day string, loads array<int>")
        rows.coalesce(1).write.json(f"{self.folder}/manifests/{load}")

    def read(self, spark: SparkSession, loads: dict[str, list[int]] | None = None) -> DataFrame:
        """The table, or only some days' loads of it."""
        found = self.loads(spark) if loads is None else loads
        paths = [f"{self.load_path(load)}/{self.date}={day}" for day, held in found.items() for load in held]
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).option("basePath", f"{self.folder}/loads").parquet(*paths)
        return rows.select(*spark.createDataFrame([], self.schema).columns)
