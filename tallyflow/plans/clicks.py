"""Ad-click analytics: clicks per day and ad, blocked-user review, reach per ad.

Input is the raw click log (``click_id``, ``arrived_at``, ``line = "date user_name ad_id
[key=value ...]"``) and a small blocklist (``user_name``, ``blocked``). A user is blocked
when some blocklist row with exactly the same name (case and spaces matter) has
``blocked = true``. Repeated deliveries share a ``click_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import split_fields
from tallyflow.operators.joins import drop_flagged, keep_flagged, mark_flagged
from tallyflow.sources.logs import parse_click_lines, valid
from tallyflow.sources.tables import read_table


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_click_lines")


def _blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_blocklist")


def daily_ad_clicks(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``(date, ad_id, clicks)`` of countable clicks by users not blocked, each click id once."""
    counted = valid(parse_click_lines(clicks))
    passing = drop_flagged(counted, blocklist, "user_name", "user_name", "blocked")
    return passing.groupBy("date", "ad_id").agg(F.count_distinct("click_id").alias("clicks"))


def ad_daily_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_ad_clicks(_clicks(spark, tables_dir), _blocklist(spark, tables_dir))


# DuckDB: click lines split on single spaces.
CLICKS_SQL = r"""
SELECT click_id, arrived_at, line, p[1] AS date, p[2] AS user_name, p[3] AS ad_id, len(p) AS n
FROM (SELECT *, string_split(line, ' ') AS p FROM ad_click_lines)
"""
BLOCKED_USERS_SQL = "SELECT DISTINCT user_name FROM user_blocklist WHERE blocked"

AD_DAILY_CLICKS_SQL = f"""
SELECT date, ad_id, count(DISTINCT click_id) AS clicks FROM ({CLICKS_SQL})
WHERE n >= 3 AND user_name <> '' AND regexp_full_match(ad_id, 'ad[0-9]+')
  AND user_name NOT IN ({BLOCKED_USERS_SQL})
GROUP BY date, ad_id
"""


def blocklist_split(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``(date, ad_id, kept, blocked)``: countable clicks per day and ad, split by the blocklist.

    Each click id counts once. Clicks are marked by the blocklist's flagged names, and one
    aggregate then counts both sides.
    """
    counted = valid(parse_click_lines(clicks))
    marked = mark_flagged(counted, blocklist, "user_name", "user_name", "blocked", "_is_blocked").select(
        "date", "ad_id", "click_id", "_is_blocked"
    )
    once = marked.dropDuplicates(["date", "ad_id", "click_id"])
    return once.groupBy("date", "ad_id").agg(
        F.count(F.when(~F.col("_is_blocked"), True)).alias("kept"),
        F.count(F.when(F.col("_is_blocked"), True)).alias("blocked"),
    )


def blocklist_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocklist_split(_clicks(spark, tables_dir), _blocklist(spark, tables_dir))


BLOCKLIST_EFFECT_SQL = f"""
WITH c AS (SELECT DISTINCT date, ad_id, click_id, user_name IN ({BLOCKED_USERS_SQL}) AS is_blocked
           FROM ({CLICKS_SQL}) WHERE n >= 3 AND user_name <> '' AND regexp_full_match(ad_id, 'ad[0-9]+'))
SELECT date, ad_id, count(*) FILTER (WHERE NOT is_blocked) AS kept, count(*) FILTER (WHERE is_blocked) AS blocked
FROM c GROUP BY 1, 2
"""


def blocked_user_clicks(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """``(date, user_name, clicks)`` for blocked users, each click id once."""
    parts = split_fields(F.col("line"), " ")
    keyed = clicks.select(
        "click_id", F.get(parts, 0).alias("date"), F.get(parts, 1).alias("user_name"), F.size(parts).alias("_n")
    ).where(F.col("_n") >= 2)
    blocked = keep_flagged(keyed, blocklist, "user_name", "user_name", "blocked")
    return blocked.groupBy("date", "user_name").agg(F.count_distinct("click_id").alias("clicks"))


def blocked_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocked_user_clicks(_clicks(spark, tables_dir), _blocklist(spark, tables_dir))


BLOCKED_CLICK_REPORT_SQL = f"""
SELECT date, user_name, count(DISTINCT click_id) AS clicks FROM ({CLICKS_SQL})
WHERE n >= 2 AND user_name IN ({BLOCKED_USERS_SQL})
GROUP BY date, user_name
"""


def ad_reach(clicks: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(ad_id, reach_estimate)``: distinct users per ad from a bounded HyperLogLog sketch.

    Small ads are counted exactly by the sketch's list mode; large ones carry about 0.8 %
    relative standard error at ``lg_k = 14``.
    """
    counted = valid(parse_click_lines(clicks))
    est = counted.groupBy("ad_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).alias("_e"))
    return est.select("ad_id", F.greatest(F.col("_e").cast("double"), F.lit(1.0)).alias("reach_estimate"))


def approx_ad_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_reach(_clicks(spark, tables_dir))


AD_REACH_EXACT_SQL = f"""
SELECT ad_id, count(DISTINCT user_name) AS reach FROM ({CLICKS_SQL})
WHERE n >= 3 AND user_name <> '' AND regexp_full_match(ad_id, 'ad[0-9]+') GROUP BY ad_id
"""
