"""Finding benchmark passages in training documents, a few replaced words allowed.

Each mask marks which words of a window of eight count and which are ignored. A training
window and a benchmark window with the same counted words are a hit. Around a hit the two
texts are laid side by side and compared word by word. The two masks together hit every
stretch of 13 words of which at most two were replaced. Items of eight and nine words have
more masks, which together ignore each word once; shorter ones have one that counts all words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.tables import read_table

MASKS = ("11001111", "11101011")
NARROW_MASKS = ("00111111", "11110111", "11111100")
SPAN = 8
NARROW = 9
LEAST_WORDS = 5
WINDOW = 13
REPLACED = 2
BROADCAST_WORDS = 2_000_000


def _words(text: str) -> Column:
    """Lower-case words without ASCII punctuation; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\s\p{Punct}]+"), "")


def _seeds(words: str, at: str, masks: tuple[str, ...]) -> Column:
    """One hash for each mask, of the counted words of the window that starts at ``at``."""
    word = [F.col(words)[F.col(at) + k] for k in range(len(masks[0]))]
    return F.array(*[F.xxhash64(F.lit(mask), *[w for w, counts in zip(word, mask) if counts == "1"]) for mask in masks])


def _windows(words: str, span: int) -> Column:
    size = F.size(words)
    return F.when(size >= span, F.sequence(F.lit(0), size - span)).otherwise(F.array().cast("array<int>"))


def _masks(sizes: list[int]) -> list[tuple[str, ...]]:
    """The masks that items of these sizes need, by length."""
    found = [("1" * size,) for size in sizes if size < SPAN]
    if any(SPAN <= size <= NARROW for size in sizes):
        return [*found, MASKS + NARROW_MASKS]
    return [*found, MASKS] if any(size > NARROW for size in sizes) else found


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, text_hash, item_id, matched_words, item_words, first_word)`` per document and benchmark item.

    An item overlaps a document if, laid side by side, some 13 consecutive words (all words
    of a shorter item) agree but for two at most (in proportion for a shorter item). The row
    gives the best alignment: how many words agree, and where in the document it begins, from 0.
    ``text_hash`` is the document text's ``xxhash64``.

    Items of fewer than eight words must occur as they are; those of fewer than ``least_words``
    are common phrases and overlap nothing, as do null and empty texts.
    Rows that repeat an id and text are reported once, also with a null id. Repeated
    benchmark rows are one item. Only ``doc_id``, ``item_id`` and ``text`` are read.
    """
    items = benchmark.select("item_id", _words("text").alias("item")).where(F.size("item") >= least_words).distinct()
    # One row for each size up to that of the narrow items, and one for all above.
    sizes = items.groupBy(F.least(F.size("item"), F.lit(NARROW + 1)).alias("size")).agg(F.sum(F.size("item"))).collect()
    words = sum(row[1] for row in sizes)
    # The benchmark's words were just counted: only a set of bounded size is sent to every executor.
    sent = F.broadcast if words <= BROADCAST_WORDS else (lambda table: table)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words("text").alias("words"))
    found = []
    for masks in _masks([row["size"] for row in sizes]) or [MASKS]:
        span = len(masks[0])
        fitting = items.where(F.size("item") == span) if span < SPAN else items
        seeds = fitting.select("item_id", "item", F.explode(_windows("item", span)).alias("item_at"))
        seeds = seeds.select("item_id", "item_at", F.explode(_seeds("item", "item_at", masks)).alias("seed")).distinct()
        windows = texts.select("*", F.explode(_windows("words", span)).alias("at"))
        found.append(windows.select("*", F.explode(_seeds("words", "at", masks)).alias("seed")).join(sent(seeds), "seed"))
    hits = reduce(DataFrame.unionByName, found)
    hits = hits.join(sent(items), "item_id")
    start = F.greatest(F.col("at") - F.col("item_at"), F.lit(0))
    skipped = F.greatest(F.col("item_at") - F.col("at"), F.lit(0))
    hits = hits.groupBy(
        "doc_id", "text_hash", "item_id", start.alias("first_word"), skipped.alias("skipped"), "item"
    ).agg(F.any_value(F.slice("words", start + 1, F.size("item"))).alias("part"))

    length = F.least(F.size("part"), F.size("item") - F.col("skipped"))
    agree = F.zip_with(
        F.slice("part", F.lit(1), length), F.slice("item", F.col("skipped") + 1, length), lambda a, b: (a == b).cast("int")
    )
    window = F.least(F.lit(WINDOW), F.size("item"))
    replaced = F.when(F.col("window") < SPAN, 0).otherwise(F.floor(F.col("window") * REPLACED / WINDOW))
    enough = F.exists(
        F.sequence(F.lit(1), F.size("agree") - F.col("window") + 1),
        lambda k: _total(F.slice("agree", k, F.col("window"))) >= F.col("window") - replaced,
    )
    found = (
        hits.withColumn("agree", agree).withColumn("window", window)
        .where(F.when(F.size("agree") >= F.col("window"), enough).otherwise(False))
        .select("doc_id", "text_hash", "item_id", _total(F.col("agree")).alias("matched_words"),
                F.size("item").alias("item_words"), "first_word")
    )
    best = F.max(F.struct("matched_words", "item_words", (-F.col("first_word")).alias("place"))).alias("best")
    return found.groupBy("doc_id", "text_hash", "item_id").agg(best).select(
        "doc_id", "text_hash", "item_id", "best.matched_words", "best.item_words", (-F.col("best.place")).alias("first_word")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap no benchmark item, with all their columns; rows with a null id too."""
    found = benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("id"), "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(found["id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that each document holds, with the length and place of the overlap."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return benchmark_overlaps(docs, benchmark).drop("text_hash")
