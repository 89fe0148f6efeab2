"""People records held as JSON lines: parsing, partition values, schema merging, Parquet.

Input is ``person_json`` (``file_path``, ``line_no``, ``json``): the lines of JSON files
stored under ``gender=<g>/country=<c>/`` directories. A line counts when it is one
complete JSON object; ``age`` given as a quoted digit string counts as its number. The
``run_*`` jobs apply the same rules to real JSON-lines files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import observed_totals
from tallyflow.session import work_dir
from tallyflow.sources.files import read_parquet, write_parquet
from tallyflow.sources.logs import json_field, json_object, path_partition, people_columns
from tallyflow.sources.tables import read_table

PARTITIONS = ("gender", "country")
PEOPLE_SCHEMA = "id bigint, name string, age bigint"
PARTITIONED_SCHEMA = "id bigint, name string, age bigint, gender string, country string"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_json")


def parsed_people(lines: DataFrame, json_col: str = "json") -> DataFrame:
    """Input rows plus ``_obj`` (the parsed object, NULL when the line is not one)."""
    return lines.withColumn("_obj", json_object(F.col(json_col)))


# ---------------------------------------------------------------- JSON text to columns


def json_to_columns(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, parsed, id, name, age)`` for every input row."""
    p = parsed_people(lines)
    return p.select("file_path", "line_no", F.col("_obj").isNotNull().alias("parsed"), *people_columns(F.col("_obj")))


def json_strings_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_to_columns(_lines(spark, tables_dir))


# DuckDB: a line is a complete object when json_valid and its type is OBJECT.
PEOPLE_JSON_SQL = r"""
SELECT file_path, line_no, parsed, CASE WHEN parsed THEN raw END AS json FROM (
  SELECT file_path, line_no, json AS raw,
         coalesce(json_valid(json) AND json_type(CASE WHEN json_valid(json) THEN json END) = 'OBJECT', false) AS parsed
  FROM person_json)
"""

JSON_STRINGS_TO_TABLE_SQL = f"""
SELECT file_path, line_no, parsed,
  TRY_CAST(json_extract_string(json, '$.id') AS BIGINT) AS id,
  json_extract_string(json, '$.name') AS name,
  TRY_CAST(json_extract_string(json, '$.age') AS BIGINT) AS age
FROM ({PEOPLE_JSON_SQL})
"""


def people(lines: DataFrame) -> DataFrame:
    """``(id, name, age)`` of every complete-JSON line, repeats kept."""
    p = parsed_people(lines).where(F.col("_obj").isNotNull())
    return p.select(*people_columns(F.col("_obj")))


def people_with_partitions(lines: DataFrame) -> DataFrame:
    """``(id, name, age, gender, country)``; the last two from the file's directory names, as text."""
    p = parsed_people(lines).where(F.col("_obj").isNotNull())
    return p.select(*people_columns(F.col("_obj")), *[path_partition("file_path", n).alias(n) for n in PARTITIONS])


def people_partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_with_partitions(_lines(spark, tables_dir))


PEOPLE_PARTITION_LOAD_SQL = f"""
SELECT TRY_CAST(json_extract_string(json, '$.id') AS BIGINT) AS id, json_extract_string(json, '$.name') AS name,
       TRY_CAST(json_extract_string(json, '$.age') AS BIGINT) AS age,
       regexp_extract(file_path, '/gender=([^/]*)/', 1) AS gender,
       regexp_extract(file_path, '/country=([^/]*)/', 1) AS country
FROM ({PEOPLE_JSON_SQL}) WHERE parsed
"""


def read_people_files(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """People from JSON-lines files stored under ``root/gender=<g>/country=<c>/``.

    ``path`` may be ``root`` or any folder below it; partition columns are discovered from
    the directory names below ``root`` and kept as text (``076`` stays ``076``). Lines are
    parsed as in ``people_with_partitions``: empty and incomplete lines are skipped.
    """
    schema = "value string, " + ", ".join(f"{n} string" for n in PARTITIONS)
    lines = spark.read.schema(schema).option("basePath", root).text(path or root)
    p = parsed_people(lines, "value").where(F.col("_obj").isNotNull())
    return p.select(*people_columns(F.col("_obj")), *PARTITIONS)


def people_all_fields(lines: DataFrame) -> DataFrame:
    """``(id, name, age, tags, address)``: every complete-JSON line under the union of fields."""
    p = parsed_people(lines).where(F.col("_obj").isNotNull())
    obj = F.col("_obj")
    return p.select(
        *people_columns(obj),
        json_field(obj, "$.tags", "array<string>").alias("tags"),
        json_field(obj, "$.address", "struct<city:string,zip:string>").alias("address"),
    )


def people_schema_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_all_fields(_lines(spark, tables_dir))


PEOPLE_SCHEMA_MERGE_SQL = f"""
SELECT TRY_CAST(json_extract_string(json, '$.id') AS BIGINT) AS id, json_extract_string(json, '$.name') AS name,
       TRY_CAST(json_extract_string(json, '$.age') AS BIGINT) AS age,
       CAST(json_extract(json, '$.tags') AS VARCHAR[]) AS tags,
       CASE WHEN json_extract(json, '$.address') IS NOT NULL AND json_type(json, '$.address') = 'OBJECT'
            THEN {{'city': json_extract_string(json, '$.address.city'), 'zip': json_extract_string(json, '$.address.zip')}} END AS address
FROM ({PEOPLE_JSON_SQL}) WHERE parsed
"""


# ---------------------------------------------------------------- one record per person


def merged_people(lines: DataFrame) -> DataFrame:
    """``(id, names, ages, lines)``: every name and age that the files give for an id, sorted, and its number of lines.

    More than one entry shows that the files disagree. Each task keeps distinct values only.
    """
    return people(lines).where("id IS NOT NULL").groupBy("id").agg(
        F.array_sort(F.collect_set("name")).alias("names"), F.array_sort(F.collect_set("age")).alias("ages"),
        F.count("*").alias("lines"),
    )


def people_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_people(_lines(spark, tables_dir))


PEOPLE_BY_ID_SQL = f"""
WITH p AS (
  SELECT TRY_CAST(json_extract_string(json, '$.id') AS BIGINT) AS id, json_extract_string(json, '$.name') AS name,
         TRY_CAST(json_extract_string(json, '$.age') AS BIGINT) AS age
  FROM ({PEOPLE_JSON_SQL}) WHERE parsed)
SELECT id, coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names,
       coalesce(list_sort(list(DISTINCT age) FILTER (WHERE age IS NOT NULL)), []) AS ages, count(*) AS lines
FROM p WHERE id IS NOT NULL GROUP BY id
"""


# ---------------------------------------------------------------- JSON lines to Parquet


def json_lines_to_parquet(lines: DataFrame, output: str, overwrite: bool = False) -> dict:
    """Write ``(name, age)`` of accepted lines as Parquet; count empty and rejected lines.

    Counts are observed during the write (one pass): ``{"accepted", "empty", "rejected"}``.
    """
    p = parsed_people(lines)
    text = F.col("json")
    observed, observation = observed_totals(
        p, "json_lines",
        accepted=F.count(F.when(F.col("_obj").isNotNull(), True)),
        empty=F.count(F.when(F.trim(text) == "", True)),
        rejected=F.count(F.when(F.col("_obj").isNull() & (F.trim(text) != ""), True)),
    )
    rows = observed.where(F.col("_obj").isNotNull()).select(
        json_field(F.col("_obj"), "$.name", "string").alias("name"),
        json_field(F.col("_obj"), "$.age", "bigint").alias("age"),
    )
    write_parquet(rows, output, overwrite=overwrite)
    return observation.get


def run_json_to_parquet(
    spark: SparkSession, inputs: str | Iterable[str], output: str, overwrite: bool = False
) -> dict:
    """Job: JSON-lines files (any folder tree) to Parquet ``(name, age)``; returns line counts."""
    lines = spark.read.option("recursiveFileLookup", "true").text(
        [inputs] if isinstance(inputs, str) else list(inputs)
    ).withColumnRenamed("value", "json")
    return json_lines_to_parquet(lines, output, overwrite=overwrite)


def json_to_parquet(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Convert the JSON lines to Parquet in a fresh folder and return the written rows."""
    output = output or work_dir(spark, "people_parquet")
    json_lines_to_parquet(_lines(spark, tables_dir), output)
    return spark.read.parquet(output)


JSON_TO_PARQUET_SQL = f"""
SELECT json_extract_string(json, '$.name') AS name, TRY_CAST(json_extract_string(json, '$.age') AS BIGINT) AS age
FROM ({PEOPLE_JSON_SQL}) WHERE parsed
"""


# ---------------------------------------------------------------- partitioned Parquet


def write_people_partitioned(rows: DataFrame, root: str, overwrite: bool = False) -> None:
    """Write ``(id, name, age, gender, country)`` rows under ``gender=/country=`` folders."""
    # Range partitioning on the partition keys keeps each writer on few folders.
    ordered = rows.repartitionByRange(*PARTITIONS, "id")
    write_parquet(ordered, root, overwrite=overwrite, partition_by=list(PARTITIONS))


def read_people_partitioned(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Read ``path`` (the root or any folder or file below it) with partition columns as text."""
    return read_parquet(spark, path or root, base_path=root, schema=PARTITIONED_SCHEMA)


def parquet_partition_discovery(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the people as partitioned Parquet to a fresh folder and read the root back."""
    root = root or work_dir(spark, "people_partitioned")
    write_people_partitioned(people_with_partitions(_lines(spark, tables_dir)), root)
    return read_people_partitioned(spark, root)


def read_merged_people(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, name, age)`` from a folder of Parquet files whose columns differ, stacked by name."""
    merged = read_parquet(spark, folder, merge_schema=True)
    cols = [
        (F.col(n) if n in merged.columns else F.lit(None)).cast(t).alias(n)
        for n, t in (("id", "bigint"), ("name", "string"), ("age", "bigint"))
    ]
    return merged.select(*cols)
