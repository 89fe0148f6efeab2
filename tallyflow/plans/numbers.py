"""Numeric text lines: totals, scaling by a parameter, secondary sort and per-date counts.

Inputs are ``pair_lines`` (``"first second"`` 32-bit integers, space-separated) and
``price_log_lines`` (``"date id price"``). Invalid lines are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import filtered_total, observed_totals
from tallyflow.operators.ranking import global_rank
from tallyflow.session import work_dir
from tallyflow.sources.files import write_parquet
from tallyflow.sources.logs import invalid, parse_pair_lines, parse_price_lines, valid
from tallyflow.sources.tables import read_table


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pair_lines")


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_log_lines")


# DuckDB: pair lines with both fields as 32-bit integers.
VALID_PAIRS_SQL = r"""
SELECT line, CAST(p[1] AS INTEGER) AS first, CAST(p[2] AS INTEGER) AS second FROM (
  SELECT line, string_split(line, ' ') AS p FROM pair_lines)
WHERE len(p) >= 2 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND regexp_full_match(p[2], '[+-]?[0-9]+')
  AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
"""


# ---------------------------------------------------------------- totals


def even_first_total(pairs: DataFrame) -> DataFrame:
    """One row: the 64-bit sum of the even first fields of valid lines; NULL if none."""
    ok = valid(parse_pair_lines(pairs))
    return filtered_total(ok, "first", F.col("first") % 2 == 0, "even_total")


def even_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return even_first_total(_pairs(spark, tables_dir))


EVEN_TOTAL_SQL = f"""
SELECT CAST(sum(first) FILTER (WHERE first % 2 = 0) AS BIGINT) AS even_total FROM ({VALID_PAIRS_SQL})
"""


def scaled(pairs: DataFrame, factor: int = 5) -> DataFrame:
    """``(value, scaled)``: each valid first field and it times ``factor``, as 64 bits."""
    ok = valid(parse_pair_lines(pairs))
    return ok.select(
        F.col("first").alias("value"), (F.col("first").cast("bigint") * F.lit(factor).cast("bigint")).alias("scaled")
    )


def scale_by_parameter(spark: SparkSession, tables_dir: str, factor: int = 5) -> DataFrame:
    return scaled(_pairs(spark, tables_dir), factor)


SCALE_BY_PARAMETER_SQL = f"SELECT first AS value, CAST(first AS BIGINT) * 5 AS scaled FROM ({VALID_PAIRS_SQL})"


def scale_and_observe(pairs: DataFrame, output: str, factor: int = 5, overwrite: bool = False) -> dict:
    """Write the scaled values to ``output`` and gather ``n_rows`` and ``total`` in the same pass.

    The figures come from an ``Observation`` on the written DataFrame, so the input is
    read once. Returns ``{"n_rows": ..., "total": ...}``.
    """
    values = scaled(pairs, factor)
    observed, observation = observed_totals(
        values, "scale_totals",
        n_rows=F.count(F.lit(1)),
        total=F.sum(F.col("value").cast("bigint")),
    )
    write_parquet(observed, output, overwrite=overwrite)
    return observation.get


def observed_total(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """``(n_rows, total)`` observed while the scaling job writes its values."""
    output = output or work_dir(spark, "scaled")
    figures = scale_and_observe(_pairs(spark, tables_dir), output)
    return spark.createDataFrame([(figures["n_rows"], figures["total"])], "n_rows bigint, total bigint")


OBSERVED_TOTAL_SQL = f"SELECT count(*) AS n_rows, CAST(sum(first) AS BIGINT) AS total FROM ({VALID_PAIRS_SQL})"


# ---------------------------------------------------------------- secondary sort


def secondary_sorted(pairs: DataFrame) -> DataFrame:
    """``(rank, first, second, line)`` ordered by first, then second, both descending.

    Equal pairs share a rank (1 + the number of lines strictly greater). One distributed
    sort of the lines both numbers them and yields the output order.
    """
    ok = valid(parse_pair_lines(pairs)).select("first", "second", "line")
    order = [F.desc("first"), F.desc("second")]
    ranked = global_rank(ok, order, "rank", tie_cols=["first", "second"])
    return ranked.select(F.col("rank").cast("bigint"), "first", "second", "line")


def secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return secondary_sorted(_pairs(spark, tables_dir))


def run_secondary_sort(spark: SparkSession, inputs: str, output: str, quarantine: str, overwrite: bool = False) -> DataFrame:
    """Job: sort integer-pair text lines, write them in order, quarantine invalid lines."""
    lines = spark.read.text(inputs).withColumnRenamed("value", "line")
    write_parquet(invalid(parse_pair_lines(lines)).select("line", "reason"), quarantine, overwrite=overwrite)
    result = secondary_sorted(lines)
    write_parquet(result, output, overwrite=overwrite)
    return result


SECONDARY_SORT_SQL = f"""
SELECT rank() OVER (ORDER BY first DESC, second DESC) AS rank, first, second, line FROM ({VALID_PAIRS_SQL})
"""


# ---------------------------------------------------------------- price log per date


def log_counts(lines: DataFrame) -> DataFrame:
    """``(date, count)``: valid ``date id price`` lines per date string (a row count)."""
    ok = valid(parse_price_lines(lines))
    return ok.groupBy("date").agg(F.count(F.lit(1)).alias("count"))


def daily_log_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_counts(_prices(spark, tables_dir))


def run_daily_log_counts(
    spark: SparkSession, inputs: str, output: str, quarantine: str, overwrite: bool = False
) -> DataFrame:
    """Job: count valid price-log lines per date from text files; invalid lines to ``quarantine``."""
    lines = spark.read.text(inputs).withColumnRenamed("value", "line")
    write_parquet(invalid(parse_price_lines(lines)).select("line", "reason"), quarantine, overwrite=overwrite)
    counts = log_counts(lines)
    write_parquet(counts, output, overwrite=overwrite)
    return counts


VALID_PRICES_SQL = r"""
SELECT p[1] AS date, CAST(p[2] AS INTEGER) AS id FROM (
  SELECT string_split(regexp_replace(line, '\r$', ''), ' ') AS p FROM price_log_lines)
WHERE len(p) >= 3 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
"""

DAILY_LOG_COUNTS_SQL = f"SELECT date, count(*) AS count FROM ({VALID_PRICES_SQL}) GROUP BY date"


def log_distinct_ids(lines: DataFrame) -> DataFrame:
    """``(date, records, ids)``: valid lines and distinct ids per date string."""
    ok = valid(parse_price_lines(lines))
    return ok.groupBy("date").agg(F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("ids"))


def daily_log_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_distinct_ids(_prices(spark, tables_dir))


DAILY_LOG_DISTINCT_IDS_SQL = f"""
SELECT date, count(*) AS records, count(DISTINCT id) AS ids FROM ({VALID_PRICES_SQL}) GROUP BY date
"""
