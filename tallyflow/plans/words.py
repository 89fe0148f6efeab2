"""Word frequencies over text files: totals, a ranked vocabulary and each file's top words.

Words are space-separated tokens with the Java ``split`` rule (see
``tallyflow.functions.text``); case, tabs and punctuation stay inside words. The query
functions read ``text_files`` (``file_path``, ``content``) from a tables folder; the
``run_*`` jobs read real files from any folder tree and write their results.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.text import flatten_newlines, java_split, split_lines, words_of_document
from tallyflow.operators.ranking import global_rank, top_n_per_group
from tallyflow.session import work_dir
from tallyflow.sources.files import pair_lines, read_lines, read_whole_files, write_parquet, write_text
from tallyflow.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_files")


# ---------------------------------------------------------------- word count


def count_line_words(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``(word, count)`` over text lines: one explode, then a map-side combined count."""
    words = lines.select(F.explode(java_split(F.col(line_col), " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_document_words(files: DataFrame) -> DataFrame:
    """``(word, count)`` over whole documents cut into lines at LF, CRLF or CR."""
    words = files.select(F.explode(words_of_document("content")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_document_words(_files(spark, tables_dir))


def run_word_count(
    spark: SparkSession,
    inputs: str | Iterable[str],
    output: str,
    overwrite: bool = False,
    min_partitions: int | None = None,
) -> DataFrame:
    """Job: count words of every file under ``inputs`` and write ``(word,count)`` text lines.

    An existing ``output`` folder is an error unless ``overwrite`` is set; ``min_partitions``
    spreads few large input splits over more tasks.
    """
    counts = count_line_words(read_lines(spark, inputs, min_partitions=min_partitions))
    write_text(pair_lines(counts, "word", "count"), output, overwrite=overwrite)
    return counts


# DuckDB: lines of each document, then the Java split rule on single spaces.
DOCUMENT_WORDS_SQL = r"""
WITH f AS (
  SELECT file_path, content, regexp_replace(content, '(\r\n|\r|\n)$', '') AS body FROM text_files
), l AS (
  SELECT file_path, unnest(CASE WHEN content = '' THEN []::VARCHAR[]
                               ELSE string_split_regex(body, '\r\n|\r|\n') END) AS line
  FROM f
)
SELECT file_path, unnest(CASE WHEN line = '' THEN ['']
                              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(line, ' '), ' ') END) AS word
FROM l
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({DOCUMENT_WORDS_SQL}) GROUP BY word"


# ---------------------------------------------------------------- ranked vocabulary


def rank_words(files: DataFrame, literal_newlines: bool = False) -> DataFrame:
    """``(rank, word, count)`` over whole documents, each flattened to one line first.

    Ranks follow count descending, then word in code-point order, 1..n without gaps;
    they are computed by a distributed sort, not a single-partition window, and the
    result comes back in rank order.
    """
    line = flatten_newlines(F.col("content"), literal=literal_newlines)
    counts = count_line_words(files.select(line.alias("value")))
    order = [F.desc("count"), F.asc("word")]
    ranked = global_rank(counts, order)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def document_word_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_words(_files(spark, tables_dir))


def run_document_word_ranking(
    spark: SparkSession, inputs: str | Iterable[str], output: str, overwrite: bool = False
) -> DataFrame:
    """Job: read whole files with their paths, rank their words, write Parquet in rank order."""
    ranked = rank_words(read_whole_files(spark, inputs))
    write_parquet(ranked, output, overwrite=overwrite)
    return ranked


DOCUMENT_WORD_RANKING_SQL = r"""
WITH l AS (SELECT regexp_replace(content, '\r\n|\r|\n', ' ', 'g') AS line FROM text_files),
w AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM l
), c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c
"""


# ---------------------------------------------------------------- top words per file


def top_words_per_file(files: DataFrame, n: int = 3) -> DataFrame:
    """``(file_path, rank, word, count)``: each file's ``n`` most frequent non-empty words."""
    lines = files.select("file_path", F.explode(split_lines("content")).alias("line"))
    words = lines.select("file_path", F.explode(java_split("line", " ")).alias("word"))
    counts = words.where(F.col("word") != "").groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_n_per_group(counts, ["file_path"], [F.desc("count"), F.asc("word")], n)
    return ranked.select("file_path", F.col("rank").cast("int"), "word", "count")


def file_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words_per_file(_files(spark, tables_dir))


FILE_TOP_WORDS_SQL = f"""
WITH c AS (SELECT file_path, word, count(*) AS count FROM ({DOCUMENT_WORDS_SQL}) WHERE word <> ''
           GROUP BY 1, 2)
SELECT file_path, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY count DESC, word) AS rank FROM c)
WHERE rank <= 3
"""


# ---------------------------------------------------------------- word index


def word_index(files: DataFrame) -> DataFrame:
    """``(word, file_path, count, line_nos)``: how often each file has a word, and in which lines, from 1."""
    lines = files.select("file_path", F.posexplode(split_lines("content")).alias("at", "line"))
    words = lines.select("file_path", (F.col("at") + 1).alias("line_no"), F.explode(java_split("line", " ")).alias("word"))
    return words.where("word <> ''").groupBy("word", "file_path").agg(
        F.count("*").alias("count"), F.array_sort(F.collect_set("line_no")).alias("line_nos")
    )


def write_word_index(files: DataFrame, path: str) -> DataFrame:
    """Write the index in order of words, so that a lookup by word reads only the part that holds it."""
    index = word_index(files).repartitionByRange("word", "file_path").sortWithinPartitions("word", "file_path")
    index.write.parquet(path)
    return files.sparkSession.read.parquet(path)


def text_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_word_index(_files(spark, tables_dir), f"{work_dir(spark, 'word_index')}/index")


TEXT_SEARCH_INDEX_SQL = r"""
WITH f AS (SELECT file_path, string_split_regex(content, '\r\n|\r|\n') AS lines FROM text_files),
l AS (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM f),
w AS (SELECT file_path, line_no, unnest(string_split(line, ' ')) AS word FROM l)
SELECT word, file_path, count(*) AS count, list_sort(list(DISTINCT line_no)) AS line_nos
FROM w WHERE word <> '' GROUP BY word, file_path
"""
