"""Numeric-line queries against DuckDB SQL and the secondary-sort order."""

from __future__ import annotations

import os

import pytest

from tallyflow.plans import numbers

from .oracle import assert_same_rows, duck

ORACLE_CASES = [
    (numbers.even_total, numbers.EVEN_TOTAL_SQL),
    (numbers.scale_by_parameter, numbers.SCALE_BY_PARAMETER_SQL),
    (numbers.observed_total, numbers.OBSERVED_TOTAL_SQL),
    (numbers.secondary_sort, numbers.SECONDARY_SORT_SQL),
    (numbers.daily_log_counts, numbers.DAILY_LOG_COUNTS_SQL),
    (numbers.daily_log_distinct_ids, numbers.DAILY_LOG_DISTINCT_IDS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), duck(small_dir, sql))


def test_secondary_sort_numeric_order_and_ties(spark):
    # Made-up lines for the test, with out-of-range, non-numeric and short ones.
    lines = spark.createDataFrame(
        [("9 1",), ("10 1",), ("-2147483648 1",), ("1 2",), ("1 2 x",), ("2147483648 1",), ("x12 3",), ("5",)],
        "line string",
    )
    got = [(r.rank, r.line) for r in numbers.secondary_sorted(lines).collect()]
    assert [g[0] for g in got] == [1, 2, 3, 3, 5]
    assert got[0][1] == "10 1" and got[1][1] == "9 1" and got[4][1] == "-2147483648 1"


def test_sum_is_null_without_even_values(spark):
    lines = spark.createDataFrame([("1 2",), ("3 4",)], "line string")
    assert numbers.even_first_total(lines).first().even_total is None


def test_observed_figures_come_from_the_write(spark, scratch):
    lines = spark.createDataFrame([(f"{i} 0",) for i in range(1, 11)], "line string")
    out = os.path.join(scratch, "scaled")
    figures = numbers.scale_and_observe(lines, out)
    assert figures == {"n_rows": 10, "total": 55}
    assert sorted(r.scaled for r in spark.read.parquet(out).collect()) == [5 * i for i in range(1, 11)]
