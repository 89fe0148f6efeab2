"""Small golden cases with known answers: joins, co-groups, per-key tops, totals, logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyflow.operators.aggregates import filtered_total
from tallyflow.operators.joins import cogroup
from tallyflow.plans import numbers


def test_many_to_many_join_and_cogroup(spark):
    # Small tables of names and scores with repeated ids on each side.
    names = spark.createDataFrame(
        [(1, "zhangsan"), (2, "lisi"), (3, "wangwu"), (4, "zhaoliu"), (1, "lilang")], "id int, name string"
    )
    marks = spark.createDataFrame([(1, 69), (1, 68), (2, 35), (2, 97), (3, 48), (3, 52), (4, 21)], "id int, score int")
    joined = names.join(marks, "id")
    assert joined.count() == 9
    assert {r.id: r["count"] for r in joined.groupBy("id").count().collect()} == {1: 4, 2: 2, 3: 2, 4: 1}
    grouped = {r.id: (sorted(r.names), sorted(r.scores)) for r in cogroup(names, marks, "id", "name", "score", "names", "scores").collect()}
    assert grouped[1] == (["lilang", "zhangsan"], [68, 69]) and len(grouped) == 4


def test_numbers_even_sum_total_and_scaling(spark):
    values = spark.createDataFrame([(f"{i} 0",) for i in range(1, 11)], "line string")
    assert numbers.even_first_total(values).first().even_total == 30
    assert sorted(r.scaled for r in numbers.scaled(values).collect()) == [5 * i for i in range(1, 11)]
    total = filtered_total(spark.range(1, 11), "id", F.lit(True), "total").first().total
    assert total == 55


def test_dated_log_counts(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame(
        [("2016-11-10 1234 56.26",), ("2016-11-10 1234 12.33",), ("2016-11-10 1235 36.78",), ("2016-11-10 1236 7.52",),
         ("2016-11-11 1237 5.26",), ("2016-11-11 1238 1.22",), ("2016-11-12 1239 23.66",)],
        "line string",
    )
    assert {r.date: r["count"] for r in numbers.log_counts(lines).collect()} == {"2016-11-10": 4, "2016-11-11": 2, "2016-11-12": 1}
    ids = {r.date: (r.records, r.ids) for r in numbers.log_distinct_ids(lines).collect()}
    assert ids["2016-11-10"] == (4, 3)
