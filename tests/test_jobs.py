"""The command-line jobs, run in-process on the test session."""

from __future__ import annotations

import os

from tallyflow.__main__ import build_parser, run
from tallyflow.plans import numbers, search

from .oracle import assert_same_rows, duck


def _run(spark, *argv):
    return run(build_parser().parse_args(list(argv)), spark)


def test_daily_search_jobs(spark, small_dir, scratch):
    src = os.path.join(small_dir, "search_log_lines.parquet")
    out = os.path.join(scratch, "uv_job")
    result = _run(spark, "daily_search_uv", "--input", src, "--output", out)
    assert_same_rows(result, duck(small_dir, search.DAILY_SEARCH_UV_SQL))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.where("line_id IS NULL OR reason IS NULL").count() == 0
    assert quarantine.count() > 0
    top_out = os.path.join(scratch, "top_job")
    top = _run(spark, "daily_top_searches", "--input", src, "--output", top_out, "--view", "uv_view")
    assert_same_rows(top, duck(small_dir, search.DAILY_TOP_SEARCHES_SQL))
    assert spark.sql("SELECT count(*) AS n FROM uv_view").first().n == len(duck(small_dir, search.DAILY_SEARCH_UV_SQL))


def test_log_count_job_from_text(spark, scratch):
    src = os.path.join(scratch, "price_in")
    os.makedirs(src, exist_ok=True)
    # Made-up log lines for the test: a CRLF line, a repeat, an 'n/a' price, an empty line.
    with open(os.path.join(src, "log.txt"), "w", newline="") as f:
        f.write("2016-11-10 1234 56.26\r\n2016-11-10 1234 56.26\n2016-11-11 12 n/a\n\n2016-11-11 7 1.5 extra\n")
    out, bad = os.path.join(scratch, "price_out"), os.path.join(scratch, "price_bad")
    counts = {r.date: r["count"] for r in _run(spark, "daily_log_counts", "--input", src, "--output", out, "--quarantine", bad).collect()}
    assert counts == {"2016-11-10": 2, "2016-11-11": 1}
    assert spark.read.parquet(bad).count() == 2


def test_secondary_sort_job(spark, scratch):
    src = os.path.join(scratch, "pairs_in")
    os.makedirs(src, exist_ok=True)
    with open(os.path.join(src, "sort.txt"), "w") as f:
        f.write("1 2\n1 3\n2 1\n3 1\n2 4\n4 1\n1 5\nx 1\n")
    got = numbers.run_secondary_sort(spark, src, os.path.join(scratch, "pairs_out"), os.path.join(scratch, "pairs_bad"))
    assert [r.line for r in got.collect()] == ["4 1", "3 1", "2 4", "2 1", "1 5", "1 3", "1 2"]


def test_command_line_word_count(scratch):
    import subprocess
    import sys

    src = os.path.join(scratch, "cli_in")
    os.makedirs(src, exist_ok=True)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("hello spark\nhello  yarn\n")
    out = os.path.join(scratch, "cli_out")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "tallyflow", "--master", "local[2]", "word_count", "--input", src, "--output", out],
        cwd=repo, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    lines = []
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name)) as f:
                lines += f.read().splitlines()
    assert sorted(lines) == sorted(["(hello,2)", "(spark,1)", "(,1)", "(yarn,1)"])


def test_stream_command_processes_landed_files(spark, scratch):
    from tallyflow.streaming import jobs

    landing = os.path.join(scratch, "cli_landing")
    os.makedirs(landing, exist_ok=True)
    # Made-up notes for the test.
    with open(os.path.join(landing, "n1.txt"), "w") as f:
        f.write("a b\nc")
    out = os.path.join(scratch, "cli_stream_out")
    _run(spark, "stream", "file_lines", "--landing", landing, "--output", out,
         "--checkpoint", out + "_checkpoint", "--once")
    with open(os.path.join(landing, "n2.txt"), "w") as f:
        f.write("d")
    _run(spark, "stream", "file_lines", "--landing", landing, "--output", out,
         "--checkpoint", out + "_checkpoint", "--once")
    got = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in jobs.file_lines_result(spark, out).collect())
    assert got == [("n1.txt", 1, "a b"), ("n1.txt", 2, "c"), ("n2.txt", 1, "d")]


def test_a_load_that_fails_leaves_the_table_as_it_was(spark, scratch):
    import gzip

    import pytest

    from tallyflow.sources.catalog import create_delimited_table, load_overwrite

    src = os.path.join(scratch, "versions_src")
    os.makedirs(src)
    create_delimited_table(spark, "versioned", "name STRING, n INT", os.path.join(scratch, "versioned"), sep="|")
    assert spark.table("versioned").count() == 0
    with open(os.path.join(src, "a.tsv"), "w") as f:
        f.write("one\t1\ntwo\t2\n")
    load_overwrite(spark, "versioned", src)
    before = spark.table("versioned")
    # A made-up broken source: a compressed file that ends too early.
    with open(os.path.join(src, "b.tsv.gz"), "wb") as f:
        f.write(gzip.compress(b"three\t3\n" * 100_000)[:-400])
    with pytest.raises(Exception):
        load_overwrite(spark, "versioned", src)
    assert sorted(tuple(r) for r in spark.table("versioned").collect()) == [("one", 1), ("two", 2)]
    load_overwrite(spark, "versioned", os.path.join(src, "a.tsv"))
    assert before.count() == spark.table("versioned").count() == 2
    assert [t.name for t in spark.catalog.listTables() if t.name.startswith("versioned_")] == []


RETRIED = """
import sys
from pyspark import TaskContext
from pyspark.sql import SparkSession
from tallyflow.sources.files import foreach_rows

spark = SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false").getOrCreate()
spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)

def deliver(row, context):
    if row.id % 100 == 60 and TaskContext.get().attemptNumber() == 0:
        raise OSError("the first attempt fails")
    return f"row {row.id}"

foreach_rows(spark.range(200).repartition(3), deliver, sys.argv[1])
"""


def test_a_task_that_runs_again_leaves_each_outcome_once(spark, scratch):
    import subprocess
    import sys

    out = os.path.join(scratch, "retried")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", RETRIED, out], cwd=repo, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "the first attempt fails" in done.stderr
    assert sorted(r["outcome"] for r in spark.read.parquet(out).collect()) == sorted(f"row {i}" for i in range(200))
