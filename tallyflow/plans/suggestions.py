"""What to offer people who search: related terms, completions, spellings, matching files and terms to advertise on.

Input is the raw search log (see ``tallyflow.plans.search``). Terms and users compare exactly
as written, empty terms are left out, and repeated deliveries of a line change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import split_lines
from tallyflow.operators.ranking import global_rank, top_n_per_group
from tallyflow.plans.impressions import COUNTED_CLICKS_SQL
from tallyflow.plans.search import VALID_SEARCHES_SQL, valid_searches
from tallyflow.session import durable
from tallyflow.sources.logs import parse_click_lines, valid
from tallyflow.sources.tables import read_table

BLOCK_TERMS = 500
PART_CHARACTERS = 4_000_000
PART_MATCHES = 500_000


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_searches(read_table(spark, tables_dir, "search_log_lines")).where("word <> ''")


# ---------------------------------------------------------------- related terms


def related(searches: DataFrame, n: int = 5, block: int = BLOCK_TERMS) -> DataFrame:
    """``(word, rank, related_word, visits, similarity)``: the terms searched most in the same visits as a term.

    A visit is what one user searched on one day. Similarity is the share of the visits with
    either term that had both. Terms are numbered in their order, and pairs are made of the
    numbers and of how many visits each term has, so that all it takes to rank a pair comes with
    it. A visit with very many terms is dealt into blocks of about ``block``; each two blocks are
    paired in a task of their own.
    """
    visits = searches.select("date", "user_name", "word").distinct()
    terms = global_rank(visits.groupBy("word").agg(F.count("*").alias("total")), [F.asc("word")], "term")
    blocks = visits.groupBy("date", "user_name").agg(F.ceil(F.count("*") / block).alias("blocks")).where(F.col("blocks") > 0)
    numbered = visits.join(terms, "word").select("date", "user_name", "term", "total")
    dealt = numbered.join(blocks, ["date", "user_name"]).withColumn("own", F.pmod("term", "blocks"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    sides = [F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b")]
    # Both sides of the join are the same rows and columns, so they are shuffled once.
    dealt = dealt.select("date", "user_name", *sides, "own", "term", "total")
    pairs = dealt.alias("one").join(dealt.alias("two"), ["date", "user_name", "a", "b"]).where("one.term < two.term AND (a = b OR one.own <> two.own)")
    pairs = pairs.select("one.term", "one.total", F.col("two.term").alias("other"), F.col("two.total").alias("other_total"))
    both = pairs.groupBy("term", "other", "total", "other_total").agg(F.count("*").alias("visits"))

    both = both.withColumn("similarity", F.col("visits") / (F.col("total") + F.col("other_total") - F.col("visits")))
    ways = F.explode(F.array(F.struct("term", F.col("other").alias("related")), F.struct(F.col("other").alias("term"), F.col("term").alias("related"))))
    order = [F.desc("similarity"), F.desc("visits"), F.asc("related")]
    ranked = top_n_per_group(both.select(ways.alias("pair"), "visits", "similarity").select("pair.*", "visits", "similarity"), ["term"], order, n)
    named = ranked.join(terms.select("term", "word"), "term").join(terms.select(F.col("term").alias("related"), F.col("word").alias("related_word")), "related")
    return named.select("word", F.col("rank").cast("int"), "related_word", "visits", "similarity")


def related_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related(_searches(spark, tables_dir))


RELATED_SEARCHES_SQL = f"""
WITH v AS (SELECT DISTINCT date, user_name, word FROM ({VALID_SEARCHES_SQL}) WHERE word <> ''),
t AS (SELECT word, count(*) AS total FROM v GROUP BY word),
p AS (SELECT a.word, b.word AS related_word, count(*) AS visits FROM v a
      JOIN v b ON a.date = b.date AND a.user_name = b.user_name AND a.word <> b.word GROUP BY 1, 2),
s AS (SELECT p.*, visits / (t.total + u.total - visits) AS similarity
      FROM p JOIN t ON t.word = p.word JOIN t u ON u.word = p.related_word)
SELECT word, CAST(rank AS INTEGER) AS rank, related_word, visits, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY similarity DESC, visits DESC, related_word) AS rank FROM s)
WHERE rank <= 5
"""


# ---------------------------------------------------------------- completions and spellings


def searchers_of_terms(searches: DataFrame) -> DataFrame:
    """``(word, searchers)``: how many people searched each term."""
    return searches.groupBy("word").agg(F.count_distinct("user_name").alias("searchers"))


def completions(terms: DataFrame, n: int = 10) -> DataFrame:
    """``(prefix, rank, word, searchers)``: for every beginning of a term, the ``n`` terms that most people search."""
    sizes = F.sequence(F.lit(1), F.length("word"))
    begun = terms.select("word", "searchers", F.explode(F.transform(sizes, lambda size: F.left("word", size))).alias("prefix"))
    ranked = top_n_per_group(begun, ["prefix"], [F.desc("searchers"), F.asc("word")], n)
    return ranked.select("prefix", F.col("rank").cast("int"), "word", "searchers")


def search_completions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completions(searchers_of_terms(_searches(spark, tables_dir)))


SEARCHERS_SQL = f"SELECT word, count(DISTINCT user_name) AS searchers FROM ({VALID_SEARCHES_SQL}) WHERE word <> '' GROUP BY word"

SEARCH_COMPLETIONS_SQL = f"""
WITH p AS (SELECT array_to_string(list_slice(regexp_extract_all(word, '(?s).'), 1, n), '') AS prefix, word, searchers
           FROM ({SEARCHERS_SQL}), LATERAL (SELECT unnest(range(1, len(regexp_extract_all(word, '(?s).')) + 1)) AS n))
SELECT prefix, CAST(rank AS INTEGER) AS rank, word, searchers FROM (
  SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY searchers DESC, word) AS rank FROM p) WHERE rank <= 10
"""

WHOLE, SHORTENED = -1, -2


def _rests(places: list[tuple[Callable, Callable]], whole: int) -> Column:
    """Each term as it is and without one character, each under a place and a letter."""
    def without(at: Column) -> Column:
        rest = F.concat(F.left("word", at), F.substr("word", at + 2))
        return F.array(*[
            F.struct(rest.alias("rest"), place(at).cast("int").alias("place"), letter(at).alias("letter")) for place, letter in places
        ])

    own = F.struct(F.col("word").alias("rest"), F.lit(whole).alias("place"), F.lit("").alias("letter"))
    return F.explode(F.array_distinct(F.concat(F.array(own), F.flatten(F.transform(F.sequence(F.lit(0), F.length("word") - 1), without))))).alias("at")


def spelling_suggestions(terms: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, searchers, suggestion, suggestion_searchers)`` for terms with a far more popular one an edit away.

    An edit inserts, deletes or replaces one character or swaps two neighbours. Terms an edit
    apart are equal once one character is left out of either or both: at the same place if it
    was replaced, the same character at neighbouring places if two were swapped. Only the two
    most popular terms are kept for each such rest, so no group of similar terms is paired up.
    """
    def none(_: Column) -> Column:
        return F.lit("")

    def letter(at: Column) -> Column:
        return F.substr("word", at + 1, F.lit(1))

    offered = _rests([(lambda at: at, none), (lambda at: at, letter), (lambda _: F.lit(SHORTENED), none)], WHOLE)
    sought = _rests([(lambda at: at, none), (lambda at: at - 1, letter), (lambda at: at + 1, letter), (lambda _: F.lit(WHOLE), none)], SHORTENED)
    at = ["rest", "place", "letter"]
    best = top_n_per_group(terms.select("word", "searchers", offered).select("at.*", "word", "searchers"), at, [F.desc("searchers"), F.asc("word")], 2, rank_col=None)
    best = best.select(*at, F.struct((-F.col("searchers")).alias("n"), F.col("word").alias("word")).alias("other"))
    near = terms.select("word", "searchers", sought).select("at.*", "word", "searchers").join(best, at)
    near = near.where((F.col("other.word") != F.col("word")) & (-F.col("other.n") >= ratio * F.col("searchers")))
    return near.groupBy("word", "searchers").agg(F.min("other").alias("other")).select(
        "word", "searchers", F.col("other.word").alias("suggestion"), (-F.col("other.n")).alias("suggestion_searchers")
    )


def search_spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spelling_suggestions(searchers_of_terms(_searches(spark, tables_dir)))


SEARCH_SPELLING_SUGGESTIONS_SQL = f"""
WITH t AS ({SEARCHERS_SQL}),
p AS (SELECT a.word, a.searchers, b.word AS suggestion, b.searchers AS suggestion_searchers
      FROM t a JOIN t b ON b.searchers >= 10 * a.searchers AND a.word <> b.word
        AND abs(length(a.word) - length(b.word)) <= 1 AND damerau_levenshtein(a.word, b.word) = 1)
SELECT word, searchers, suggestion, suggestion_searchers FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY suggestion_searchers DESC, suggestion) AS rank FROM p) WHERE rank = 1
"""


# ---------------------------------------------------------------- terms behind ad clicks


def terms_before_clicks(searches: DataFrame, clicks: DataFrame, hours: int = 24) -> DataFrame:
    """``(ad_id, word, clicks, users)``: what the people who clicked an ad had searched for last, at most ``hours`` before.

    Searches and clicks are put in order hour by hour; what earlier hours leave over is one
    search per user and hour, so a user with very many rows is spread over their hours.
    """
    term = F.struct(F.col("arrived_at").alias("at"), "line_id", "word")
    searched = searches.select("user_name", "arrived_at", term.alias("term"), F.lit(None).cast("long").alias("click_id"), F.lit(None).cast("string").alias("ad_id"))
    clicked = valid(parse_click_lines(clicks)).dropDuplicates(["click_id"]).select(
        "user_name", "arrived_at", F.lit(None).cast(searched.schema["term"].dataType).alias("term"), "click_id", "ad_id"
    )
    events = searched.unionByName(clicked).withColumn("hour", F.floor(F.unix_micros("arrived_at") / 3_600_000_000))
    # A search at the very time of a click comes before it: null ids sort first.
    in_hour = Window.partitionBy("user_name", "hour").orderBy("arrived_at", "click_id").rowsBetween(Window.unboundedPreceding, 0)
    near = events.withColumn("near", F.max("term").over(in_hour)).where("click_id IS NOT NULL")
    before = Window.partitionBy("user_name").orderBy("hour").rangeBetween(-hours, -1)
    earlier = events.groupBy("user_name", "hour").agg(F.max("term").alias("term")).select("user_name", "hour", F.max("term").over(before).alias("earlier"))
    found = near.join(earlier, ["user_name", "hour"], "left").withColumn("found", F.coalesce("near", "earlier"))
    recent = F.unix_micros("arrived_at") - F.unix_micros("found.at") <= hours * 3_600_000_000
    return found.where(recent).groupBy("ad_id", "found.word").agg(F.count("*").alias("clicks"), F.count_distinct("user_name").alias("users"))


def ad_click_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms_before_clicks(_searches(spark, tables_dir), read_table(spark, tables_dir, "ad_click_lines"))


AD_CLICK_SEARCH_TERMS_SQL = f"""
WITH s AS (SELECT user_name, arrived_at, arg_max(word, line_id) AS word FROM ({VALID_SEARCHES_SQL}) WHERE word <> '' GROUP BY 1, 2)
SELECT c.ad_id, s.word, count(*) AS clicks, count(DISTINCT c.user_name) AS users
FROM ({COUNTED_CLICKS_SQL}) c ASOF JOIN s ON c.user_name = s.user_name AND c.arrived_at >= s.arrived_at
WHERE c.arrived_at - s.arrived_at <= INTERVAL 24 HOUR GROUP BY 1, 2
"""


# ---------------------------------------------------------------- files that match a term


def _parts(size: int | None, most: int) -> int:
    return -(-(size or 1) // most)


def matching_files(terms: DataFrame, files: DataFrame, n: int = 10) -> DataFrame:
    """``(term, rank, file_path, score)``: the ``n`` files that match each term best, by the BM25 formula.

    A file scores for every word of the term that it holds, more for rare words and for words
    that make up more of it. Words are cut at single spaces, and texts also at line ends.
    Texts, and later the matches of words and files, are dealt into parts of bounded size, so
    that what a task holds does not grow with them.
    """
    # One row: the number of files, and the characters in them.
    size = files.agg(F.count("*").alias("files"), F.sum(F.length("content")).alias("characters")).first()
    dealt = files.select("file_path", "content").repartition(_parts(size["characters"], PART_CHARACTERS), "file_path")
    words = dealt.select("file_path", F.explode(split_lines("content")).alias("line")).select("file_path", F.explode(F.split("line", " ")).alias("word"))
    counts = words.where("word <> ''").groupBy("file_path", "word").agg(F.count("*").alias("f"))
    held = counts.groupBy("word").agg(F.count("*").alias("n"), F.sum("f").alias("total"))
    asked = terms.select("term", F.explode(F.array_distinct(F.split("term", " "))).alias("word")).where("word <> ''")
    # The mean number of words is over all files, empty ones included.
    asked = durable(asked.join(held, "word").crossJoin(F.broadcast(held.agg(F.sum("total").alias("words")))).drop("total"))
    matches = asked.agg(F.sum("n")).first()[0]
    weight = F.log(1 + (size["files"] - F.col("n") + 0.5) / (F.col("n") + 0.5))
    share = F.col("f") + 0.3 + 0.9 * F.col("length") / (F.col("words") / size["files"])
    measured = counts.withColumn("length", F.sum("f").over(Window.partitionBy("file_path")))
    found = measured.join(asked, "word").select("term", "file_path", (weight * 2.2 * F.col("f") / share).alias("part"))
    found = found.repartition(_parts(matches, PART_MATCHES), "term", "file_path")
    scored = found.groupBy("term", "file_path").agg(F.round(F.sum("part"), 9).alias("score"))
    ranked = top_n_per_group(scored, ["term"], [F.desc("score"), F.asc("file_path")], n)
    return ranked.select("term", F.col("rank").cast("int"), "file_path", "score")


def text_file_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _searches(spark, tables_dir).select(F.col("word").alias("term")).distinct()
    return matching_files(terms, read_table(spark, tables_dir, "text_files"))


TEXT_FILE_SEARCH_SQL = rf"""
WITH w AS (SELECT file_path, unnest(string_split_regex(content, '[ \r\n]')) AS word FROM text_files),
c AS (SELECT file_path, word, count(*) AS f FROM w WHERE word <> '' GROUP BY 1, 2),
l AS (SELECT file_path, sum(f) AS length FROM c GROUP BY 1),
m AS (SELECT (SELECT count(*) FROM text_files) AS files, (SELECT sum(length) FROM l) / (SELECT count(*) FROM text_files) AS mean),
h AS (SELECT word, count(*) AS n FROM c GROUP BY 1),
q AS (SELECT DISTINCT word AS term, unnest(string_split(word, ' ')) AS word FROM ({VALID_SEARCHES_SQL})),
s AS (SELECT term, file_path, round(sum(ln(1 + (files - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 9) AS score
      FROM q JOIN h USING (word) JOIN c USING (word) JOIN l USING (file_path), m WHERE word <> '' GROUP BY 1, 2)
SELECT term, CAST(rank AS INTEGER) AS rank, file_path, score FROM (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY score DESC, file_path) AS rank FROM s) WHERE rank <= 10
"""
