"""Word-count queries against DuckDB SQL, the split rule and the file jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyflow.functions.text import flatten_newlines, java_split, split_lines
from tallyflow.plans import words

from .oracle import assert_same_rows, duck

ORACLE_CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.document_word_ranking, words.DOCUMENT_WORD_RANKING_SQL),
    (words.file_top_words, words.FILE_TOP_WORDS_SQL),
    (words.text_search_index, words.TEXT_SEARCH_INDEX_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), duck(small_dir, sql))


def test_java_split_rule(spark):
    df = spark.createDataFrame([(" a",), ("a  b",), ("a b  ",), ("",), ("  ",), (None,)], "s string")
    got = [r.w for r in df.select(java_split("s", " ").alias("w")).collect()]
    assert got == [["", "a"], ["a", "", "b"], ["a", "b"], [""], [], None]


def test_lines_and_flattening(spark):
    df = spark.createDataFrame([("a\r\nb\rc\n",), ("a\n\n",), ("",), ("\n",), ("a\nb",)], "c string")
    got = [r.l for r in df.select(split_lines("c").alias("l")).collect()]
    assert got == [["a", "b", "c"], ["a", ""], [], [""], ["a", "b"]]
    flat = [r.f for r in df.select(flatten_newlines("c").alias("f")).collect()]
    assert flat[4] == "a b"
    literal = [r.f for r in df.select(flatten_newlines("c", literal=True).alias("f")).collect()]
    assert literal[4] == "ab"


def test_ranking_is_ordered_and_gapless(spark, small_dir):
    ranked = words.document_word_ranking(spark, small_dir).collect()
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r["count"], r.word) for r in ranked]
    assert keys == sorted(keys)


def test_word_count_job_writes_pairs_and_refuses_overwrite(spark, scratch):
    src = os.path.join(scratch, "wc_in")
    os.makedirs(os.path.join(src, "sub"), exist_ok=True)
    with open(os.path.join(src, "a.txt"), "w", newline="") as f:
        f.write("hello scala java\r\nhello spark\r\nhello yarn\r\nhadoop spark yarn")
    with open(os.path.join(src, "sub", "b.txt"), "w", newline="") as f:
        f.write("hadoop yarn\r\nscala java")
    out = os.path.join(scratch, "wc_out")
    words.run_word_count(spark, src, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == sorted(["(hello,3)", "(spark,2)", "(yarn,3)", "(hadoop,2)", "(java,2)", "(scala,2)"])
    with pytest.raises(Exception):
        words.run_word_count(spark, src, out)
    words.run_word_count(spark, src, out, overwrite=True, min_partitions=5)
    assert sorted(r.value for r in spark.read.text(out).collect()) == lines
    ranked = words.run_document_word_ranking(spark, src, os.path.join(scratch, "rank_out"))
    top = [(r.word, r["count"]) for r in ranked.collect()][:2]
    assert top == [("hello", 3), ("yarn", 3)]
