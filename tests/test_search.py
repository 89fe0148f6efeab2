"""Search-log queries against DuckDB SQL at sf0.01, plus edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tallyflow.plans import search
from tallyflow.sources.logs import parse_search_lines

from .oracle import assert_same_rows, duck

ORACLE_CASES = [
    (search.daily_top_searches_by_platform, search.DAILY_TOP_SEARCHES_BY_PLATFORM_SQL),
    (search.weekly_top_searches, search.WEEKLY_TOP_SEARCHES_SQL),
    (search.daily_search_uv, search.DAILY_SEARCH_UV_SQL),
    (search.daily_top_searches, search.DAILY_TOP_SEARCHES_SQL),
    (search.daily_search_pv_uv, search.DAILY_SEARCH_PV_UV_SQL),
    (search.daily_unique_searchers, search.DAILY_UNIQUE_SEARCHERS_SQL),
    (search.date_word_key, search.DATE_WORD_KEY_SQL),
    (search.top_searched_words, search.TOP_SEARCHED_WORDS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), duck(small_dir, sql))


def _lines(spark, lines):
    rows = [(i, datetime.datetime(2026, 3, 1), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, arrived_at timestamp, line string")


def test_parse_rejects_short_lines_and_unreal_dates(spark):
    # Made-up dirty lines for the test: a trailing CR, impossible and US-style dates,
    # a short line, an empty line and an extra field.
    df = _lines(spark, [
        "2026-03-01\tu\tw\tbeijing\tandroid\t1.0\r",
        "2026-02-30\tu\tw\tbeijing\tandroid\t1.0",
        "3/05/2026\tu\tw\tbeijing\tandroid\t1.0",
        "2026-03-01\tu\tw\tbeijing",
        "",
        "2026-03-01\tu\tw\tbeijing\tandroid\t1.5.1\textra",
    ])
    got = {r.line_id: (r.reason, r.version) for r in parse_search_lines(df).collect()}
    assert got[0] == (None, "1.0")
    assert got[1][0] is not None and got[2][0] is not None
    assert got[3][0] is not None and got[4][0] is not None
    assert got[5] == (None, "1.5.1")


def test_top_searches_keeps_words_whole_and_drops_fourth(spark):
    # One day; 'a', 'b_c', 'd', 'e' searched by 4, 3, 2 and 1 users, with repeats.
    lines = []
    for word, users in [("a", 4), ("b_c", 3), ("d", 2), ("e", 1)]:
        for u in range(users):
            lines += [f"2026-03-01\tu{u}\t{word}\tbeijing\tandroid\t1.0"] * 2
    df = search.valid_searches(_lines(spark, lines))
    daily = search.search_uv(df)
    assert daily.count() == 4
    top = [tuple(r) for r in search.top_searches(daily).orderBy("rank").collect()]
    assert top == [("2026-03-01", 1, "a", 4), ("2026-03-01", 2, "b_c", 3), ("2026-03-01", 3, "d", 2)]
    keys = {r.date_word: (r.date, r.word) for r in search.date_word_keys(df).collect()}
    assert keys["2026-03-01_b_c"] == ("2026-03-01", "b_c")


def test_empty_allow_list_allows_all(spark):
    df = search.valid_searches(_lines(spark, ["2026-03-01\tu\tw\tShanghai\tios\t9"]))
    assert search.search_uv(df, {"city": []}).count() == 1
    with pytest.raises(ValueError):
        search.search_uv(df, {"town": ["x"]})


def test_word_length_sql_function(spark, small_dir):
    got = search.search_word_length(spark, small_dir)
    assert got.count() == got.select("line_id").distinct().count()
    # Made-up words for the test: blank, padded, emoji and NULL.
    df = _lines(spark, ["d\tu\t \t", "d\tu\t ab \t", "d\tu\t\U0001F600", "d\tu"])
    lens = {r.line_id: r.word_len for r in search.word_lengths(df).collect()}
    assert lens == {0: 0, 1: 4, 2: 2}
    assert spark.sql("SELECT strLen('abc') AS n").first().n == 3


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approximate_uv_within_bounds(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    approx = search.approx_daily_search_uv(spark, small_dir)
    exact = duck(small_dir, f"WITH v AS ({search.VALID_SEARCHES_SQL}) SELECT date, word, count(DISTINCT user_name) AS uv FROM v GROUP BY 1, 2")
    got = {(r.date, r.word): r.uv_estimate for r in approx.collect()}
    want = {(r.date, r.word): r.uv for r in exact.itertuples()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] and got[k] >= 1 for k in want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_heavy_searches_bounds(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    got = {(r.date, r.word): r.est_count for r in search.approx_top_searches(spark, small_dir).collect()}
    exact = duck(small_dir, f"""WITH v AS (SELECT DISTINCT * FROM ({search.VALID_SEARCHES_SQL})),
        c AS (SELECT date, word, count(*) AS c FROM v GROUP BY 1, 2),
        n AS (SELECT date, count(*) AS n FROM v GROUP BY 1)
        SELECT c.date, word, c, n FROM c JOIN n USING (date)""")
    for r in exact.itertuples():
        if r.c >= 0.01 * r.n:
            assert abs(got[(r.date, r.word)] - r.c) <= 0.01 * r.c
        if r.c < 0.005 * r.n:
            assert (r.date, r.word) not in got


def test_load_is_idempotent(spark, small_dir, scratch):
    import os
    from tallyflow.sources.tables import read_table
    lines = read_table(spark, small_dir, "search_log_lines")
    target = os.path.join(scratch, "search_table")
    quarantine = os.path.join(scratch, "search_quarantine")
    # First the lines that had arrived by mid-month, then the whole log (twice).
    first = search.load_search_log(lines.where(F.col("arrived_at") < F.lit("2026-03-15").cast("timestamp")), target, quarantine)
    first.count()
    search.load_search_log(lines, target, quarantine)
    table = search.load_search_log(lines, target, quarantine)
    expected = duck(small_dir, f"SELECT DISTINCT line_id FROM ({search.VALID_SEARCHES_SQL})")
    assert table.count() == len(expected)
    assert table.select("line_id").distinct().count() == len(expected)
    bad = spark.read.parquet(quarantine)
    assert bad.where("reason IS NULL").count() == 0
    assert bad.count() == bad.select("line_id").distinct().count() > 0


def test_registered_function_from_sql(spark):
    # Made-up search terms with case, width and spacing variants.
    df = _lines(spark, ["d\tu\tStraße  Café", "d\tu\t ＡＢＣ ", "d\tu\tabc", "d\tu"])
    got = {r.word: r.normalized for r in search.normalized_terms(df).collect()}
    assert got == {"Straße  Café": "strasse café", " ＡＢＣ ": "abc", "abc": "abc"}
    assert spark.sql("SELECT normTerm('  X  Y ') AS n").first().n == "x y"


def test_str_len_rule(spark):
    from tallyflow.functions.strings import str_len

    # Made-up values: NULL, empty, blank, padded, an emoji, a no-break space, an em space.
    df = spark.createDataFrame([(None,), ("",), (" \t",), (" a ",), ("\U0001F600",), (" ",), (" ",)], "s string")
    got = [r.n for r in df.select(str_len("s").alias("n")).collect()]
    assert got == [0, 0, 0, 3, 2, 1, 0]


def test_a_load_that_fails_halfway_changes_nothing(spark, small_dir, scratch, monkeypatch):
    from tallyflow.sources.dated import DatedTable
    from tallyflow.sources.tables import read_table

    lines = read_table(spark, small_dir, "search_log_lines")
    early = lines.where(F.col("arrived_at") < F.lit("2026-03-10").cast("timestamp"))
    target = scratch + "/broken_search_table"
    stored = search.load_search_log(early, target, target + "_bad").count()

    def broken(*_):
        raise OSError("the disk is full")

    with monkeypatch.context() as patched:
        patched.setattr(DatedTable, "publish", broken)
        with pytest.raises(OSError):
            search.load_search_log(lines, target, target + "_bad")
    assert search.search_table(target).read(spark).count() == stored
    expected = duck(small_dir, search.SEARCH_LOG_LOAD_SQL)
    assert_same_rows(search.load_search_log(lines, target, target + "_bad"), expected)


def test_days_loaded_often_are_put_together(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "LOADS_PER_DAY", 3)
    target = scratch + "/often_search_table"
    # Made-up lines, two of them new in each load.
    for last in range(2, 12, 2):
        rows = [(i, None, f"2026-03-0{i % 2 + 1}\tu\tw\tc\tp\t1") for i in range(last)]
        lines = spark.createDataFrame(rows, "line_id bigint, arrived_at timestamp, line string")
        table = search.load_search_log(lines, target, target + "_bad")
        assert sorted(r["line_id"] for r in table.collect()) == list(range(last))
    assert {len(held) for held in search.search_table(target).loads(spark).values()} == {2}
