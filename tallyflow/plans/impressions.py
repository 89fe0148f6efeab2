"""Ads shown and ads clicked: which impression led to a click, and how often ads are clicked.

Input is the raw click log (see ``tallyflow.plans.clicks``) and one row per ad shown
(``impression_id``, ``ad_id``, ``user_name``, ``served_at``). Repeated deliveries count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.plans.clicks import CLICKS_SQL
from tallyflow.sources.logs import parse_click_lines, valid
from tallyflow.sources.tables import read_table


def attributed_clicks(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Each countable click with the latest impression of its ad to its user, however long before.

    Returns ``(click_id, arrived_at, user_name, ad_id, impression_id, served_at)``; the last
    two are NULL for a click without an impression. Of impressions at the same time the one
    with the greatest id counts.

    Clicks and impressions are put in order hour by hour. What earlier hours leave over is one
    impression per user, ad and hour, so a pair with very many rows is spread over its hours.
    """
    pair = ["user_name", "ad_id"]
    shown = impressions.where("served_at IS NOT NULL AND user_name IS NOT NULL AND ad_id IS NOT NULL").select(
        *pair, F.col("served_at").alias("at"), F.struct("served_at", "impression_id").alias("shown"),
        F.lit(None).cast("bigint").alias("click_id"),
    )
    clicked = valid(parse_click_lines(clicks)).dropDuplicates(["click_id"]).select(
        *pair, F.col("arrived_at").alias("at"), F.lit(None).cast(shown.schema["shown"].dataType).alias("shown"),
        "click_id", F.lit(True).alias("is_click"),
    )
    events = shown.withColumn("is_click", F.lit(False)).unionByName(clicked)
    events = events.withColumn("hour", F.date_trunc("hour", "at"))

    # False sorts before true: an impression at the very time of a click comes before it.
    in_hour = Window.partitionBy(*pair, "hour").orderBy("at", "is_click").rowsBetween(Window.unboundedPreceding, 0)
    near = events.withColumn("near", F.max("shown").over(in_hour)).where("is_click")
    hours = events.groupBy(*pair, "hour").agg(F.max("shown").alias("shown"))
    before = Window.partitionBy(*pair).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select(*pair, "hour", F.max("shown").over(before).alias("earlier")).where("earlier IS NOT NULL")
    found = near.join(earlier, [*pair, "hour"], "left").withColumn("found", F.coalesce("near", "earlier"))
    return found.select("click_id", F.col("at").alias("arrived_at"), *pair, "found.impression_id", "found.served_at")


def ad_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attributed_clicks(read_table(spark, tables_dir, "ad_click_lines"), read_table(spark, tables_dir, "ad_impressions"))


COUNTED_CLICKS_SQL = f"""
SELECT DISTINCT click_id, arrived_at, user_name, ad_id FROM ({CLICKS_SQL})
WHERE n >= 3 AND user_name <> '' AND regexp_full_match(ad_id, 'ad[0-9]+')
"""

AD_CLICK_ATTRIBUTION_SQL = f"""
WITH i AS (SELECT user_name, ad_id, served_at, max(impression_id) AS impression_id FROM ad_impressions GROUP BY 1, 2, 3)
SELECT c.click_id, c.arrived_at, c.user_name, c.ad_id, i.impression_id, i.served_at
FROM ({COUNTED_CLICKS_SQL}) c ASOF LEFT JOIN i
  ON c.user_name = i.user_name AND c.ad_id = i.ad_id AND c.arrived_at >= i.served_at
"""


def hourly_click_through(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """``(ad_id, hour_start, clicks, impressions, click_through)`` per ad and UTC hour with either.

    A click belongs to the hour of its arrival, so the rate can exceed 1; it is NULL in an
    hour without impressions.
    """
    clicked = valid(parse_click_lines(clicks)).select(
        "ad_id", F.window("arrived_at", "1 hour")["start"].alias("hour_start"), F.col("click_id").alias("id"), F.lit(1).alias("click")
    )
    shown = impressions.where("ad_id IS NOT NULL").select(
        "ad_id", F.window("served_at", "1 hour")["start"].alias("hour_start"), F.col("impression_id").alias("id"), F.lit(0).alias("click")
    )
    counts = clicked.unionByName(shown).distinct().groupBy("ad_id", "hour_start").agg(
        F.sum("click").alias("clicks"), F.sum(1 - F.col("click")).alias("impressions")
    )
    rate = F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions"))
    return counts.withColumn("click_through", rate)


def ad_click_through_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_click_through(read_table(spark, tables_dir, "ad_click_lines"), read_table(spark, tables_dir, "ad_impressions"))


AD_CLICK_THROUGH_BY_HOUR_SQL = f"""
WITH e AS (
  SELECT ad_id, date_trunc('hour', arrived_at) AS hour_start, click_id AS click, NULL AS shown FROM ({COUNTED_CLICKS_SQL})
  UNION ALL
  SELECT ad_id, date_trunc('hour', served_at), NULL, impression_id FROM ad_impressions WHERE ad_id IS NOT NULL)
SELECT ad_id, hour_start, count(DISTINCT click) AS clicks, count(DISTINCT shown) AS impressions,
       count(DISTINCT click) / nullif(count(DISTINCT shown), 0) AS click_through
FROM e GROUP BY 1, 2
"""
