"""JSON people and sales queries against DuckDB SQL, plus file round trips."""

from __future__ import annotations

import os

import pytest

from tallyflow.plans import people, sales

from .oracle import assert_same_rows, duck

ORACLE_CASES = [
    (people.json_strings_to_table, people.JSON_STRINGS_TO_TABLE_SQL),
    (people.people_partition_load, people.PEOPLE_PARTITION_LOAD_SQL),
    (people.people_by_id, people.PEOPLE_BY_ID_SQL),
    (people.people_schema_merge, people.PEOPLE_SCHEMA_MERGE_SQL),
    (people.json_to_parquet, people.JSON_TO_PARQUET_SQL),
    (people.parquet_partition_discovery, people.PEOPLE_PARTITION_LOAD_SQL),
    (sales.top_sales_per_category, sales.TOP_SALES_PER_CATEGORY_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), duck(small_dir, sql))


def test_partition_values_stay_text_reading_a_leaf(spark, scratch):
    rows = spark.createDataFrame([(1, "a", 3, "male", "076"), (2, "b", None, "female", "01")], people.PARTITIONED_SCHEMA)
    root = os.path.join(scratch, "people_leaf")
    people.write_people_partitioned(rows, root)
    leaf = os.path.join(root, "gender=male", "country=076")
    got = [tuple(r) for r in people.read_people_partitioned(spark, root, leaf).collect()]
    assert got == [(1, "a", 3, "male", "076")]
    assert {r.country for r in people.read_people_partitioned(spark, root).collect()} == {"076", "01"}


def test_json_files_job_counts_rejected(spark, scratch):
    src = os.path.join(scratch, "json_in")
    os.makedirs(src, exist_ok=True)
    # Made-up people for the test, with an empty and a deliberately truncated line.
    with open(os.path.join(src, "p.json"), "w") as f:
        f.write('{"id":1,"name":"zhangshan","age":23}\n\n{"id":2,"name":"li\n{"id":3,"age":"36"}\n')
    out = os.path.join(scratch, "json_out")
    counts = people.run_json_to_parquet(spark, src, out)
    assert counts == {"accepted": 2, "empty": 1, "rejected": 1}
    written = sorted((tuple(r) for r in spark.read.parquet(out).collect()), key=repr)
    assert written == sorted([("zhangshan", 23), (None, 36)], key=repr)


def test_merged_parquet_stacks_rows(spark, scratch):
    folder = os.path.join(scratch, "merge")
    spark.createDataFrame([(1, 34)], "id bigint, age bigint").write.parquet(os.path.join(folder, "a"))
    spark.createDataFrame([(1, "zhangshan")], "id bigint, name string").write.parquet(os.path.join(folder, "b"))
    got = sorted((tuple(r) for r in people.read_merged_people(spark, folder + "/*").collect()), key=repr)
    assert got == sorted([(1, None, 34), (1, "zhangshan", None)], key=repr)


def test_sales_job_over_delimited_table(spark, scratch):
    src = os.path.join(scratch, "sales_in")
    os.makedirs(src, exist_ok=True)
    with open(os.path.join(src, "s.tsv"), "w") as f:
        f.write("p1\tphones\t10\np2\tphones\t30\np3\tphones\t\np4\tphones\t30\np5\tPhones\t5\n")
    ranked = sales.run_top_sales(spark, src, os.path.join(scratch, "sales_table"), table="sales_test")
    got = sorted(tuple(r) for r in ranked.collect())
    assert got == [("Phones", 1, "p5", 5), ("phones", 1, "p2", 30), ("phones", 2, "p4", 30), ("phones", 3, "p1", 10)]


def test_people_files_keep_partition_text(spark, scratch):
    root = os.path.join(scratch, "people_json_files")
    os.makedirs(os.path.join(root, "gender=male", "country=076"), exist_ok=True)
    os.makedirs(os.path.join(root, "gender=female", "country=US"), exist_ok=True)
    # Made-up people for the test; the third line is deliberately truncated.
    with open(os.path.join(root, "gender=male", "country=076", "a.json"), "w") as f:
        f.write('{"id":1,"name":"a","age":"23"}\n\n{"id":2,"na\n')
    with open(os.path.join(root, "gender=female", "country=US", "b.json"), "w") as f:
        f.write('{"id":3,"age":5}\n')
    got = sorted((tuple(r) for r in people.read_people_files(spark, root).collect()), key=repr)
    assert got == sorted([(1, "a", 23, "male", "076"), (3, None, 5, "female", "US")], key=repr)
    leaf = people.read_people_files(spark, root, os.path.join(root, "gender=male", "country=076"))
    assert [tuple(r) for r in leaf.collect()] == [(1, "a", 23, "male", "076")]


def test_json_readers_merge_and_discover(spark, scratch):
    from tallyflow.sources.files import read_json

    root = os.path.join(scratch, "json_merge")
    os.makedirs(os.path.join(root, "gender=male", "country=01"), exist_ok=True)
    with open(os.path.join(root, "gender=male", "country=01", "idandage.json"), "w") as f:
        f.write('{"id":1,"age":34}\n{"id":2,"age":21}\n')
    with open(os.path.join(root, "gender=male", "country=01", "idandname.json"), "w") as f:
        f.write('{"id":1,"name":"zhangshan"}\n{"id":2,"name":"lisi"}\n')
    merged = read_json(spark, root)
    assert {"id", "name", "age"} <= set(merged.columns) and merged.count() == 4
    assert merged.where("name IS NULL").count() == 2 and merged.where("age IS NULL").count() == 2
    typed = read_json(spark, os.path.join(root, "gender=male"), schema="id long, name string, age long, gender string, country string", base_path=root)
    assert {r.country for r in typed.collect()} == {"01"}


def test_a_line_must_be_one_complete_object(spark):
    from tallyflow.sources.logs import json_object

    # Made-up broken lines around a valid one.
    texts = ['{"id":1}', ' {"id":1} ', '{"id":1}{"id":2}', '{"id":1} x}', '{"id":1}}', '{"id":1},{"id":2}', '[1]', '{"id":', '', None]
    rows = spark.createDataFrame([(x,) for x in texts], "json string").select("json", json_object("json").isNotNull().alias("good"))
    assert [r["json"] for r in rows.collect() if r["good"]] == texts[:2]
