"""Operators on generated data with a hot key: results equal a brute-force computation."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import gathered_values, lists_of_counts, observed_totals
from tallyflow.operators.joins import cogroup, drop_flagged
from tallyflow.operators.ranking import global_rank, top_k, top_n_per_group


def _skewed(spark, n=60_000):
    # One key holds a third of all rows; the rest spread over many keys; some values NULL.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("key"),
        F.when(F.col("id") % 101 == 0, F.lit(None)).otherwise((F.col("id") * 7919 % 50).cast("int")).alias("v"),
    )


def test_gathered_values_match_brute_force(spark):
    df = _skewed(spark)
    rows = df.collect()
    expected = collections.defaultdict(list)
    for r in rows:
        expected[r.key].append(r.v)
    got = {r.key: r.vals for r in gathered_values(df, ["key"], "v", "vals").collect()}
    assert got.keys() == expected.keys()
    for k, vals in expected.items():
        assert got[k] == sorted(vals, key=lambda x: (x is not None, x))
    top = {r.key: r.top for r in gathered_values(df, ["key"], "v", "top", descending=True, limit=3).collect()}
    for k, vals in expected.items():
        assert top[k] == sorted((x for x in vals if x is not None), reverse=True)[:3]


def test_cogroup_with_hot_key(spark):
    left = _skewed(spark)
    right = spark.range(1000).select(
        F.when(F.col("id") < 500, F.lit("hot")).otherwise(F.lit("only_right")).alias("key"),
        (F.col("id") % 7).cast("int").alias("w"),
    )
    got = {r.key: (r.vs, r.ws) for r in cogroup(left, right, "key", "v", "w", "vs", "ws").collect()}
    assert len(got["hot"][0]) == 20_000 and len(got["hot"][1]) == 500
    assert got["only_right"][0] == [] and len(got["only_right"][1]) == 500
    assert got["k1"][1] == []


def test_global_rank_over_many_partitions(spark):
    df = spark.range(40_000).select(
        (F.col("id") * 7919 % 1000).alias("score"), F.col("id").alias("tie")
    ).repartition(13)
    # Keep the range partitions apart so that per-partition offsets are exercised.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = global_rank(df, [F.desc("score"), F.asc("tie")])
        ranked = ranked_df.collect()
        parts = ranked_df.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 1
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 40_001))
    keys = [(-r.score, r.tie) for r in by_rank]
    assert keys == sorted(keys)


def test_tied_rank_gives_sql_rank(spark):
    df = spark.range(30_000).select((F.col("id") * 7919 % 300).alias("k"), F.col("id")).repartition(7)
    rows = global_rank(df, [F.desc("k")], tie_cols=["k"]).collect()
    counts = collections.Counter(r.k for r in rows)
    for r in rows:
        assert r["rank"] == 1 + sum(n for k, n in counts.items() if k > r.k)


def test_top_n_and_top_k(spark):
    df = _skewed(spark).where(F.col("v").isNotNull())
    top = top_n_per_group(df, ["key"], [F.desc("v")], 2, rank_col="rank")
    assert top.where("key = 'hot'").count() == 2
    assert top.groupBy("key").count().where("count > 2").count() == 0
    k = top_k(df.groupBy("key").count(), [F.desc("count"), F.asc("key")], 3).collect()
    assert [r["rank"] for r in k] == [1, 2, 3] and k[0].key == "hot"


def test_top_values_of_a_count_beyond_any_array(spark):
    counted = spark.createDataFrame(
        [("a", 7, 3_000_000_000), ("a", 5, 1), ("a", None, 9), ("b", None, 4), ("c", 2, 1), ("c", 9, 2), ("c", 1, 5)],
        "key string, v int, _n bigint",
    )
    top = lists_of_counts(counted, ["key"], "v", "top", descending=True, limit=3)
    assert {r.key: r.top for r in top.collect()} == {"a": [7, 7, 7], "b": [], "c": [9, 9, 2]}


def test_secondary_sort_comes_back_in_order(spark):
    from tallyflow.plans.numbers import secondary_sorted

    # A third of the lines hold one pair.
    lines = ["5 5" if i % 3 == 0 else f"{i % 11} {i % 7}" for i in range(6000)]
    rows = secondary_sorted(spark.createDataFrame([(line,) for line in lines], "line string").repartition(6)).collect()
    pairs = sorted((tuple(map(int, line.split())) for line in lines), reverse=True)
    assert [(r.first, r.second) for r in rows] == pairs
    first = {}
    for position, pair in enumerate(pairs, 1):
        first.setdefault(pair, position)
    assert all(r["rank"] == first[r.first, r.second] for r in rows)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_blocklist_joins_alike_broadcast_or_not(spark, threshold):
    clicks = spark.createDataFrame([("a",), ("b",), ("c",)], "user_name string")
    listing = spark.createDataFrame([("a", True), ("b", True), ("c", False)], "user_name string, blocked boolean")
    default = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        kept = drop_flagged(clicks, listing, "user_name", "user_name", "blocked")
        assert [r.user_name for r in kept.collect()] == ["c"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", default)


def test_observation_fills_after_action(spark):
    df, obs = observed_totals(spark.range(10), "t", n=F.count(F.lit(1)), s=F.sum("id"))
    df.write.format("noop").mode("overwrite").save()
    assert obs.get == {"n": 10, "s": 45}


def test_tied_rank_with_hot_key_spread_over_partitions(spark):
    # A third of the rows share one key; ties must still share one rank.
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(500)).otherwise(F.col("id") * 7919 % 1000).alias("k"), F.col("id")
    ).repartition(9)
    # Keep the eight range partitions apart (small test data would be coalesced into one).
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = global_rank(df, [F.desc("k")], tie_cols=["k"])
        rows = ranked.collect()
        hot_parts = ranked.where("k = 500").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert hot_parts > 1
    counts = collections.Counter(r.k for r in rows)
    greater = {}
    running = 0
    for k in sorted(counts, reverse=True):
        greater[k] = running
        running += counts[k]
    assert all(r["rank"] == 1 + greater[r.k] for r in rows)
