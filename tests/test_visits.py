"""Sessions, retention, rising terms and ad impressions against DuckDB SQL, and their edge cases."""

from __future__ import annotations

import datetime

import pytest

from tallyflow.plans import impressions, visits

from .oracle import assert_same_rows, duck

ORACLE_CASES = [
    (visits.search_sessions, visits.SEARCH_SESSIONS_SQL),
    (visits.search_user_retention, visits.SEARCH_USER_RETENTION_SQL),
    (visits.trending_searches, visits.TRENDING_SEARCHES_SQL),
    (impressions.ad_click_attribution, impressions.AD_CLICK_ATTRIBUTION_SQL),
    (impressions.ad_click_through_by_hour, impressions.AD_CLICK_THROUGH_BY_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables, sql))


def _at(hour, minute, second=0):
    return datetime.datetime(2026, 3, 1, hour, minute, second)


def test_a_pause_as_long_as_the_gap_keeps_the_session(spark):
    # Made-up searches for the test.
    times = [_at(9, 0), _at(9, 30), _at(10, 0, 1), _at(10, 5)]
    rows = [(i, "u", "w", at) for i, at in enumerate(times)] + [(0, "u", "w", times[0])]
    found = visits.sessions(spark.createDataFrame(rows, "line_id long, user_name string, word string, arrived_at timestamp"))
    assert sorted(r.searches for r in found.collect()) == [2, 2]


def test_latest_impression_leads_to_the_click(spark):
    # Made-up clicks and impressions for the test.
    clicks = spark.createDataFrame(
        [(1, _at(9, 5), "2026-03-01 ann ad1"), (2, _at(12, 0), "2026-03-01 ann ad1"), (3, _at(8, 0), "2026-03-01 ann ad1"),
         (4, _at(12, 0), "2026-03-01 bo ad1"), (4, _at(12, 0), "2026-03-01 bo ad1")],
        "click_id long, arrived_at timestamp, line string",
    )
    shown = spark.createDataFrame(
        [(10, "ad1", "ann", _at(9, 5)), (11, "ad1", "ann", _at(9, 5)), (9, "ad1", "ann", _at(9, 1)),
         (12, "ad1", "ann", _at(12, 1)), (13, "ad1", None, _at(9, 0)), (14, None, "bo", _at(9, 0))],
        "impression_id long, ad_id string, user_name string, served_at timestamp",
    )
    found = {r.click_id: r.impression_id for r in impressions.attributed_clicks(clicks, shown).collect()}
    assert found == {1: 11, 2: 11, 3: None, 4: None}
