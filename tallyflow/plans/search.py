"""Search-log analytics: unique searchers, daily top terms, loads and approximations.

Input is the raw search log, one ``date TAB user_name TAB word TAB city TAB platform TAB
version`` line per search, with delivery ids (``line_id``) that repeat when a line was
delivered twice. Every function named after a query takes ``(spark, tables_dir)`` and
reads ``search_log_lines`` from that folder; the transforms beside them take DataFrames.
"""

from __future__ import annotations

import math

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.keys import composite_key, key_part
from tallyflow.functions.strings import register_str_len
from tallyflow.functions.text import drop_trailing_cr, split_fields
from tallyflow.functions.udfs import normalize_term, register_udf
from tallyflow.operators.filters import allow_list_filter
from tallyflow.operators.ranking import top_k, top_n_per_group
from tallyflow.session import path_exists, work_dir
from tallyflow.sources.dated import NO_DATE, DatedTable
from tallyflow.sources.logs import SEARCH_FIELDS, invalid, parse_search_lines, search_word, valid
from tallyflow.sources.tables import read_table

# Default allow-lists of the daily unique-searcher report: which cities, platforms and
# app versions count.
DEFAULT_ALLOW: dict[str, list[str]] = {
    "city": ["beijing"],
    "platform": ["android"],
    "version": ["1.0", "1.2", "1.5"],
}

# DuckDB: valid search lines (trailing CR dropped, TAB split, six fields, real date).
VALID_SEARCHES_SQL = r"""
WITH split AS (
  SELECT line_id, arrived_at, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS p
  FROM search_log_lines
), parsed AS (
  SELECT line_id, arrived_at, p[1] AS date, p[2] AS user_name, p[3] AS word, p[4] AS city,
         p[5] AS platform, p[6] AS version, len(p) AS n_fields
  FROM split
)
SELECT * FROM parsed
WHERE n_fields >= 6 AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date
"""


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_log_lines")


def valid_searches(lines: DataFrame) -> DataFrame:
    """Parsed valid search lines (every delivery, repeats included)."""
    return valid(parse_search_lines(lines))


# ---------------------------------------------------------------- daily unique searchers


def search_uv(searches: DataFrame, allow: Mapping[str, Iterable[str] | None] = DEFAULT_ALLOW) -> DataFrame:
    """``(date, word, uv)``: distinct user names per day and term after the allow-lists.

    Repeated deliveries cannot change a distinct count, so no de-duplication pass is
    needed. The distinct aggregate first shuffles on (date, word, user), which spreads
    a hot search term over all reducers.
    """
    kept = allow_list_filter(searches, allow)
    return kept.groupBy("date", "word").agg(F.count_distinct("user_name").alias("uv"))


def daily_search_uv(spark: SparkSession, tables_dir: str, allow: Mapping[str, Iterable[str] | None] = DEFAULT_ALLOW) -> DataFrame:
    return search_uv(valid_searches(_log(spark, tables_dir)), allow)


DAILY_SEARCH_UV_SQL = f"""
WITH v AS ({VALID_SEARCHES_SQL})
SELECT date, word, count(DISTINCT user_name) AS uv FROM v
WHERE city IN ('beijing') AND platform IN ('android') AND version IN ('1.0', '1.2', '1.5')
GROUP BY date, word
"""


def top_searches(daily_uv: DataFrame, n: int = 3) -> DataFrame:
    """``(date, rank, word, uv)``: per day the ``n`` terms with most unique searchers.

    Ties on uv are broken by the term in code-point order. Planned with a partial
    ``WindowGroupLimit`` before the shuffle by date.
    """
    ranked = top_n_per_group(daily_uv, ["date"], [F.desc("uv"), F.asc("word")], n)
    return ranked.select("date", F.col("rank").cast("int"), "word", "uv")


def daily_top_searches(
    spark: SparkSession,
    tables_dir: str,
    allow: Mapping[str, Iterable[str] | None] = DEFAULT_ALLOW,
    n: int = 3,
    view_name: str | None = "daily_search_uv",
) -> DataFrame:
    """Daily top terms; the daily (date, word, uv) table is also exposed to SQL as ``view_name``."""
    daily = daily_search_uv(spark, tables_dir, allow)
    if view_name:
        daily.createOrReplaceTempView(view_name)
    return top_searches(daily, n)


DAILY_TOP_SEARCHES_SQL = f"""
WITH daily AS ({DAILY_SEARCH_UV_SQL})
SELECT date, CAST(rank AS INTEGER) AS rank, word, uv FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY uv DESC, word) AS rank FROM daily)
WHERE rank <= 3
"""


def search_pv_uv(searches: DataFrame) -> DataFrame:
    """``(date, word, pv, uv)``: searches (each delivery id once) and distinct users.

    Copies of a delivery are identical rows, so distinct (date, word, user, line_id)
    removes them; the next aggregate counts lines per (date, word, user) and the last
    one sums those per (date, word). Each shuffle is combined map-side. The first shuffle
    is hashed on the delivery id too, so even one user repeating one term all day (a
    bot) is spread over all tasks before being collapsed to one row per map task.
    """
    deliveries = searches.select("date", "word", "user_name", "line_id").distinct()
    per_user = deliveries.groupBy("date", "word", "user_name").agg(F.count(F.lit(1)).alias("_pv"))
    return per_user.groupBy("date", "word").agg(
        F.sum("_pv").alias("pv"), F.count(F.lit(1)).alias("uv")
    )


def daily_search_pv_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_pv_uv(valid_searches(_log(spark, tables_dir)))


DAILY_SEARCH_PV_UV_SQL = f"""
WITH v AS ({VALID_SEARCHES_SQL})
SELECT date, word, count(DISTINCT line_id) AS pv, count(DISTINCT user_name) AS uv
FROM v GROUP BY date, word
"""


def unique_searchers(searches: DataFrame) -> DataFrame:
    """``(date, platform, uv)`` per platform as written, plus ``platform = NULL`` for the whole day."""
    users = searches.select("date", "platform", "user_name").distinct()
    per_platform = users.groupBy("date", "platform").agg(F.count(F.lit(1)).alias("uv"))
    per_day = users.groupBy("date").agg(F.count_distinct("user_name").alias("uv"))
    return per_platform.unionByName(per_day.withColumn("platform", F.lit(None).cast("string")))


def daily_unique_searchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_searchers(valid_searches(_log(spark, tables_dir))).select("date", "platform", "uv")


DAILY_UNIQUE_SEARCHERS_SQL = f"""
WITH v AS ({VALID_SEARCHES_SQL})
SELECT date, platform, count(DISTINCT user_name) AS uv FROM v GROUP BY date, platform
UNION ALL
SELECT date, NULL AS platform, count(DISTINCT user_name) AS uv FROM v GROUP BY date
"""


def platform_top_searches(searches: DataFrame, n: int = 3) -> DataFrame:
    """``(date, platform, rank, word, uv)``: each day's top ``n`` terms by unique searchers on each platform.

    Platforms are taken as written; no allow-list applies. Ties on uv go to the term first
    in code-point order.
    """
    daily = searches.groupBy("date", "platform", "word").agg(F.count_distinct("user_name").alias("uv"))
    ranked = top_n_per_group(daily, ["date", "platform"], [F.desc("uv"), F.asc("word")], n)
    return ranked.select("date", "platform", F.col("rank").cast("int"), "word", "uv")


def daily_top_searches_by_platform(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return platform_top_searches(valid_searches(_log(spark, tables_dir)), n)


DAILY_TOP_SEARCHES_BY_PLATFORM_SQL = f"""
WITH v AS ({VALID_SEARCHES_SQL}),
d AS (SELECT date, platform, word, count(DISTINCT user_name) AS uv FROM v GROUP BY 1, 2, 3)
SELECT date, platform, CAST(rank AS INTEGER) AS rank, word, uv FROM (
  SELECT *, row_number() OVER (PARTITION BY date, platform ORDER BY uv DESC, word) AS rank FROM d)
WHERE rank <= 3
"""


def weekly_top(searches: DataFrame, n: int = 10) -> DataFrame:
    """``(week_start, rank, word, uv, pv)``: each ISO week's ``n`` terms with most unique searchers.

    ``week_start`` is the Monday of the week of the search's date; pv counts each delivery
    once. Ties on uv go to more searches, then the term in code-point order. Deliveries are
    first told apart by id, then counted per user, then per term, so a hot term is spread
    over all tasks, and the ranking keeps ``n`` rows per week in each task.
    """
    weekly = searches.withColumn("week_start", F.date_trunc("week", F.col("event_date")).cast("date"))
    deliveries = weekly.select("week_start", "word", "user_name", "line_id").distinct()
    per_user = deliveries.groupBy("week_start", "word", "user_name").agg(F.count(F.lit(1)).alias("_pv"))
    counts = per_user.groupBy("week_start", "word").agg(F.count(F.lit(1)).alias("uv"), F.sum("_pv").alias("pv"))
    ranked = top_n_per_group(counts, ["week_start"], [F.desc("uv"), F.desc("pv"), F.asc("word")], n)
    return ranked.select("week_start", F.col("rank").cast("int"), "word", "uv", "pv")


def weekly_top_searches(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return weekly_top(valid_searches(_log(spark, tables_dir)), n)


WEEKLY_TOP_SEARCHES_SQL = f"""
WITH v AS ({VALID_SEARCHES_SQL}),
w AS (SELECT CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week_start, word,
             count(DISTINCT user_name) AS uv, count(DISTINCT line_id) AS pv FROM v GROUP BY 1, 2)
SELECT week_start, CAST(rank AS INTEGER) AS rank, word, uv, pv FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY uv DESC, pv DESC, word) AS rank FROM w)
WHERE rank <= 10
"""


# ---------------------------------------------------------------- keys and lengths


def date_word_keys(searches: DataFrame) -> DataFrame:
    """``(date_word, date, word)``: the joined key of each distinct (date, word) and its parts back."""
    pairs = searches.select("date", "word").distinct()
    keyed = pairs.select(composite_key("date", "word").alias("date_word"))
    return keyed.select(
        "date_word", key_part("date_word", 0).alias("date"), key_part("date_word", 1).alias("word")
    )


def date_word_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_word_keys(valid_searches(_log(spark, tables_dir)))


DATE_WORD_KEY_SQL = f"""
WITH v AS ({VALID_SEARCHES_SQL})
SELECT DISTINCT date || '_' || word AS date_word, date, word FROM v
"""


def word_lengths(lines: DataFrame) -> DataFrame:
    """``(line_id, word, word_len)`` per delivery, the length computed by SQL ``strLen``."""
    spark = lines.sparkSession
    register_str_len(spark)
    parts = split_fields(drop_trailing_cr(F.col("line")), "\t")
    words = lines.select("line_id", F.get(parts, 2).alias("word"), F.size(parts).alias("_n"))
    once = words.where(F.col("_n") >= 3).drop("_n").dropDuplicates(["line_id"])
    return once.selectExpr("line_id", "word", "strLen(word) AS word_len")


def search_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_lengths(_log(spark, tables_dir))


# ---------------------------------------------------------------- most searched words


def most_searched(lines: DataFrame, k: int = 3) -> DataFrame:
    """``(rank, word, count)``: the ``k`` terms searched most, each delivery counted once."""
    words = lines.select("line_id", search_word("line").alias("word")).where(F.col("word").isNotNull())
    counts = words.groupBy("word").agg(F.count_distinct("line_id").alias("count"))
    ranked = top_k(counts, [F.desc("count"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def top_searched_words(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return most_searched(_log(spark, tables_dir), k)


TOP_SEARCHED_WORDS_SQL = r"""
WITH w AS (
  SELECT line_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS p FROM search_log_lines
), c AS (
  SELECT p[3] AS word, count(DISTINCT line_id) AS count FROM w WHERE len(p) >= 3 GROUP BY 1
)
SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (ORDER BY count DESC, word) AS rank FROM c) WHERE rank <= 3
"""


# ---------------------------------------------------------------- approximate counts


def approx_search_uv(searches: DataFrame, lg_k: int = 14) -> DataFrame:
    """``(date, word, uv_estimate)`` from one HyperLogLog sketch per group.

    The sketch lists hashed users exactly while a group is small and switches to a fixed
    ``2**lg_k`` register array when it grows, so memory per group is bounded and small
    groups are counted without error; at ``lg_k = 14`` the relative standard error of
    large groups is about 0.8 %. Sketches are merged map-side before the shuffle.
    """
    est = searches.groupBy("date", "word").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).alias("_est")
    )
    return est.select("date", "word", F.greatest(F.col("_est").cast("double"), F.lit(1.0)).alias("uv_estimate"))


def approx_daily_search_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_search_uv(valid_searches(_log(spark, tables_dir)))


# Terms that the frequent-items sketch of a day tracks: its counts are off by about 0.02 % of the searches.
TRACKED_TERMS = 10_000


def heavy_searches(searches: DataFrame, share: float = 0.0075, lg_k: int = 14) -> DataFrame:
    """``(date, word, est_count)``: terms holding at least ``share`` of a day's searches.

    The day's searches N are its distinct delivery ids, estimated by a HyperLogLog sketch
    (about 0.8 % error at ``lg_k = 14``); the gap between the report's 0.5 % and 1 % bounds
    absorbs that error. The same pass keeps a frequent-items sketch of each day's terms, which
    tracks a fixed number of terms however many there are. At most ``1 / share`` terms can hold
    the share; twice as many are taken as candidates, since the sketch also counts repeated
    deliveries. A second pass counts only the candidates' rows, exactly, one per delivery id.
    """
    deliveries = searches.select("date", "word", "line_id")
    candidates = (
        deliveries.groupBy("date")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("line_id", lg_k)).cast("double").alias("_n"),
            F.expr(f"approx_top_k(word, {math.ceil(2 / share)}, {TRACKED_TERMS})").alias("_top"),
        )
        .select("date", "_n", F.explode("_top.item").alias("word"))
    )
    # Candidates are unique per (date, word): the join keeps each delivery once and carries
    # the day's total along for the final filter.
    exact = (
        deliveries.join(F.broadcast(candidates), ["date", "word"])
        .groupBy("date", "word", "_n")
        .agg(F.count_distinct("line_id").alias("_c"))
    )
    heavy = exact.where(F.col("_c") >= F.col("_n") * F.lit(share))
    return heavy.select("date", "word", F.col("_c").cast("double").alias("est_count"))


def approx_top_searches(spark: SparkSession, tables_dir: str, share: float = 0.0075) -> DataFrame:
    return heavy_searches(valid_searches(_log(spark, tables_dir)), share)


# ---------------------------------------------------------------- clean load

LOADED_SCHEMA = (
    "line_id bigint, arrived_at timestamp, event_date date, user_name string, word string, city string, "
    "platform string, version string"
)
QUARANTINE_SCHEMA = "line_id bigint, arrived_at timestamp, line string, reason string"
#: After so many loads a day's rows are put together again.
LOADS_PER_DAY = 10


def search_table(folder: str) -> DatedTable:
    """The clean search log in a folder."""
    return DatedTable(folder, LOADED_SCHEMA, "event_date")


def load_search_log(lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Merge raw lines into a Parquet table partitioned by ``event_date``, one row per ``line_id``.

    The lines are parsed once, into a folder that no reader sees. Those not stored yet are
    added to the table in one step at the end, so a load that fails leaves the table as it
    was, and a rerun with the same or a larger input never repeats a line. Of the stored rows,
    only the ids of the dates that the lines touch are read. Lines that do not parse go to
    ``quarantine`` with their reason, also once each. Returns the table.
    """
    spark = lines.sparkSession
    table = search_table(target)
    parsed = parse_search_lines(lines)
    good = F.col("reason").isNull()
    fields = ("line_id", "arrived_at", *SEARCH_FIELDS[1:])
    load = table.next_load(spark)
    days = table.write(
        parsed.select(*fields, "reason", F.when(~good, F.col("line")).alias("line"), F.when(good, F.col("event_date")).alias("event_date"))
        .dropDuplicates(["event_date", "line_id", "line"]),
        load,
    )
    if NO_DATE in days:
        days.remove(NO_DATE)
        bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{table.load_path(load)}/event_date={NO_DATE}")
        if path_exists(spark, quarantine):
            known = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
            same = bad["line_id"].eqNullSafe(known["line_id"]) & bad["line"].eqNullSafe(known["line"])
            bad = bad.join(known, same, "left_anti")
        bad.write.mode("append").parquet(quarantine)

    stored = table.loads(spark)
    touched = {day: stored[day] for day in days if day in stored}
    if touched:
        parsed = table.read(spark, {day: [load] for day in days})
        known = table.read(spark, touched).select("event_date", "line_id")
        new = parsed.join(known, ["event_date", "line_id"], "left_anti").select(*parsed.columns)
        full = {day: held for day, held in touched.items() if len(held) >= LOADS_PER_DAY}
        load += 1
        days = table.write(new.unionByName(table.read(spark, full)), load)
        stored = {day: held for day, held in stored.items() if day not in full}
    if days:
        table.publish(spark, stored | {day: [*stored.get(day, []), load] for day in days}, load)
    return table.read(spark)


def search_log_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the search log into a fresh (or given) table folder, then rerun the load.

    The rerun over the same input must leave the table unchanged: one row per delivery.
    Bad lines go to ``<target>_quarantine``.
    """
    target = target or work_dir(spark, "search_table")
    lines = _log(spark, tables_dir)
    load_search_log(lines, target, target + "_quarantine")
    return load_search_log(lines, target, target + "_quarantine")


SEARCH_LOG_LOAD_SQL = f"""
SELECT DISTINCT line_id, arrived_at, CAST(date AS DATE) AS event_date, user_name, word, city, platform, version
FROM ({VALID_SEARCHES_SQL})
"""


# ---------------------------------------------------------------- standalone jobs


def _raw_lines(spark: SparkSession, inputs: str) -> DataFrame:
    """Raw search lines from Parquet (``line_id``, ``arrived_at``, ``line``) or from text files.

    Text files carry no delivery ids; their lines are numbered by file and position.
    """
    if inputs.endswith(".parquet"):
        return spark.read.parquet(inputs)
    text = spark.read.option("recursiveFileLookup", "true").text(inputs)
    return text.select(
        F.xxhash64(F.col("_metadata.file_path"), F.monotonically_increasing_id()).alias("line_id"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def run_daily_search_uv(
    spark: SparkSession,
    inputs: str,
    output: str,
    allow: Mapping[str, Iterable[str] | None] = DEFAULT_ALLOW,
    overwrite: bool = False,
) -> DataFrame:
    """Job: daily unique searchers to ``output/result``, invalid lines to ``output/quarantine``."""
    parsed = parse_search_lines(_raw_lines(spark, inputs))
    mode = "overwrite" if overwrite else "errorifexists"
    invalid(parsed).select("line_id", "line", "reason").write.mode(mode).parquet(f"{output}/quarantine")
    result = search_uv(valid(parsed), allow)
    result.write.mode(mode).parquet(f"{output}/result")
    return spark.read.parquet(f"{output}/result")


def run_daily_top_searches(
    spark: SparkSession,
    inputs: str,
    output: str,
    allow: Mapping[str, Iterable[str] | None] = DEFAULT_ALLOW,
    n: int = 3,
    view_name: str = "daily_search_uv",
    overwrite: bool = False,
) -> DataFrame:
    """Job: each day's top ``n`` terms to ``output/result``; the daily table is written to
    ``output/daily`` and registered as SQL view ``view_name``; invalid lines to ``output/quarantine``."""
    parsed = parse_search_lines(_raw_lines(spark, inputs))
    mode = "overwrite" if overwrite else "errorifexists"
    invalid(parsed).select("line_id", "line", "reason").write.mode(mode).parquet(f"{output}/quarantine")
    search_uv(valid(parsed), allow).write.mode(mode).parquet(f"{output}/daily")
    daily = spark.read.parquet(f"{output}/daily")
    daily.createOrReplaceTempView(view_name)
    top_searches(daily, n).write.mode(mode).parquet(f"{output}/result")
    return spark.read.parquet(f"{output}/result")


# ---------------------------------------------------------------- a user's function from SQL


def normalized_terms(lines: DataFrame, function_name: str = "normTerm", view_name: str = "search_terms") -> DataFrame:
    """``(word, normalized)`` for every distinct search term, normalised by a registered function.

    The user's Python function (``functions.udfs.normalize_term``: NFKC, full case folding,
    spaces collapsed) is registered under ``function_name`` and called from SQL; it runs
    once per distinct term, in Arrow batches.
    """
    spark = lines.sparkSession
    register_udf(spark, function_name, normalize_term, "string")
    terms = lines.select(search_word("line").alias("word")).where(F.col("word").isNotNull()).distinct()
    terms.createOrReplaceTempView(view_name)
    return spark.sql(f"SELECT word, {function_name}(word) AS normalized FROM {view_name}")


def registered_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_terms(_log(spark, tables_dir))
