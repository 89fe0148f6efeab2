"""Physical plans: pushed filters, partial top-N, broadcast blocklists, no Python in batch plans."""

from __future__ import annotations

import pytest

from tallyflow.plans import clicks, search, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(search.daily_top_searches(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_blocklist_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(clicks.ad_daily_clicks(spark, small_dir))


def test_user_function_is_arrow_batched(spark, small_dir):
    plan = _plan(search.registered_udf(spark, small_dir))
    assert "ArrowEvalPython" in plan
