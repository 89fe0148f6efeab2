"""Click-log queries against DuckDB SQL, and blocklist semantics."""

from __future__ import annotations

import datetime

import pytest

from tallyflow.plans import clicks

from .oracle import assert_same_rows, duck

ORACLE_CASES = [
    (clicks.blocklist_effect, clicks.BLOCKLIST_EFFECT_SQL),
    (clicks.ad_daily_clicks, clicks.AD_DAILY_CLICKS_SQL),
    (clicks.blocked_click_report, clicks.BLOCKED_CLICK_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), duck(small_dir, sql))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reach_within_five_percent(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    got = {r.ad_id: r.reach_estimate for r in clicks.approx_ad_reach(spark, small_dir).collect()}
    want = {r.ad_id: r.reach for r in duck(small_dir, clicks.AD_REACH_EXACT_SQL).itertuples()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_blocklist_flags(spark):
    t = datetime.datetime(2026, 3, 1)
    lines = spark.createDataFrame(
        [(1, t, "2026-03-01 tom ad1"), (2, t, "2026-03-01 ann ad1"), (3, t, "2026-03-01 bo ad1"),
         (3, t, "2026-03-01 bo ad1"), (4, t, "2026-03-01  bo ad1"), (5, t, "2026-03-01 bo adx")],
        "click_id bigint, arrived_at timestamp, line string",
    )
    block = spark.createDataFrame(
        [("tom", True, t), ("tom", True, t), ("ann", False, t), ("bo", None, t)],
        "user_name string, blocked boolean, updated_at timestamp",
    )
    got = {(r.ad_id, r.clicks) for r in clicks.daily_ad_clicks(lines, block).collect()}
    assert got == {("ad1", 2)}
    report = {(r.user_name, r.clicks) for r in clicks.blocked_user_clicks(lines, block).collect()}
    assert report == {("tom", 1)}
