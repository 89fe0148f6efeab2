"""How people come back to the search service: sessions, retention and terms on the rise.

Input is the raw search log (see ``tallyflow.plans.search``). Users and words compare
exactly as written, and repeated deliveries of a line count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.operators.ranking import top_n_per_group
from tallyflow.plans.search import VALID_SEARCHES_SQL, valid_searches
from tallyflow.sources.tables import read_table


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_searches(read_table(spark, tables_dir, "search_log_lines"))


def sessions(searches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``(user_name, session_start, session_end, searches, words)``: runs of searches without a longer pause than the gap.

    Searches of one user within one slot as long as the gap always share a session. So they
    are first summed up per slot, and only slots are put in order: a user with very many
    searches has one row per slot in the window, not one per search.
    """
    slot = F.floor(F.unix_micros("arrived_at") / F.lit(gap_minutes * 60_000_000)).alias("slot")
    once = searches.select("line_id", "user_name", "word", "arrived_at").distinct()
    terms = once.groupBy("user_name", slot, "word").agg(
        F.count("*").alias("n"), F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")
    )
    slots = terms.groupBy("user_name", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_name").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.when(pause <= gap_minutes * 60_000_000, 0).otherwise(1)
    numbered = slots.withColumn("starts", starts).select(
        F.col("user_name").alias("_user"), F.col("slot").alias("_slot"), F.sum("starts").over(in_order).alias("session")
    )
    same = terms["user_name"].eqNullSafe(numbered["_user"]) & terms["slot"].eqNullSafe(numbered["_slot"])
    return terms.join(numbered, same).groupBy("user_name", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("n").alias("searches"), F.count_distinct("word").alias("words"),
    ).drop("session")


def search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions(_searches(spark, tables_dir))


SEARCH_SESSIONS_SQL = f"""
WITH v AS (SELECT DISTINCT line_id, user_name, word, arrived_at FROM ({VALID_SEARCHES_SQL})),
s AS (SELECT *, CASE WHEN arrived_at - lag(arrived_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM v WINDOW w AS (PARTITION BY user_name ORDER BY arrived_at, line_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY arrived_at, line_id) AS session FROM s)
SELECT user_name, min(arrived_at) AS session_start, max(arrived_at) AS session_end,
       count(*) AS searches, count(DISTINCT word) AS words
FROM n GROUP BY user_name, session
"""


def retention(searches: DataFrame) -> DataFrame:
    """``(first_date, days_after, users, cohort_users)``: of the users new on a day, how many searched again later.

    Each user is reduced to the days of their searches before their first day is sought.
    """
    days = searches.select("user_name", "event_date").distinct()
    days = days.withColumn("first_date", F.min("event_date").over(Window.partitionBy("user_name")))
    after = F.date_diff("event_date", "first_date").alias("days_after")
    users = days.groupBy("first_date", after).agg(F.count("*").alias("users"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("first_date"))
    return users.withColumn("cohort_users", cohort)


def search_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention(_searches(spark, tables_dir))


SEARCH_USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_name, CAST(date AS DATE) AS day FROM ({VALID_SEARCHES_SQL})),
f AS (SELECT user_name, min(day) AS first_date FROM d GROUP BY user_name),
c AS (SELECT first_date, count(*) AS cohort_users FROM f GROUP BY first_date)
SELECT first_date, CAST(day - first_date AS INTEGER) AS days_after, count(*) AS users, any_value(cohort_users) AS cohort_users
FROM d JOIN f USING (user_name) JOIN c USING (first_date) GROUP BY 1, 2
"""


def trending(searches: DataFrame, n: int = 10) -> DataFrame:
    """``(date, rank, word, uv, week_uv)``: each day's terms whose unique searchers grew most.

    Growth is the day's unique searchers less the mean of the seven calendar days before,
    compared in whole numbers. Only terms that grew are listed; ties go to the term first in
    code-point order.
    """
    daily = searches.groupBy("date", F.unix_date("event_date").alias("day"), "word").agg(
        F.count_distinct("user_name").alias("uv")
    )
    week = Window.partitionBy("word").orderBy("day").rangeBetween(-7, -1)
    grown = daily.withColumn("week_uv", F.coalesce(F.sum("uv").over(week), F.lit(0)))
    grown = grown.withColumn("growth", 7 * F.col("uv") - F.col("week_uv")).where("growth > 0")
    ranked = top_n_per_group(grown, ["date"], [F.desc("growth"), F.asc("word")], n)
    return ranked.select("date", F.col("rank").cast("int"), "word", "uv", "week_uv")


def trending_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trending(_searches(spark, tables_dir))


TRENDING_SEARCHES_SQL = f"""
WITH d AS (SELECT date, CAST(date AS DATE) AS day, word, count(DISTINCT user_name) AS uv
           FROM ({VALID_SEARCHES_SQL}) GROUP BY 1, 2, 3),
g AS (SELECT a.date, a.word, a.uv, CAST(coalesce(sum(b.uv), 0) AS BIGINT) AS week_uv
      FROM d a LEFT JOIN d b ON a.word = b.word AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY 1, 2, 3)
SELECT date, CAST(rank AS INTEGER) AS rank, word, uv, week_uv FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY 7 * uv - week_uv DESC, word) AS rank
  FROM g WHERE 7 * uv > week_uv)
WHERE rank <= 10
"""
