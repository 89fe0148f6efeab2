"""Grouping of spelling variants: words one edit apart, and the common word that a rare one stands for.

Two words one edit apart share two thirds of their letters in place. So words are dealt into
blocks of adjacent lengths and equal two thirds, three for each of the two lengths a word
can be paired with. Within a block, products of the words' letter counts give the squared
distances between all of them; those of at most two are verified letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import durable, ship_library
from tallyflow.sources.tables import read_table

LEAST_LETTERS = 7
LEAST_OCCURRENCES = 2
RATIO = 10
ROWS = 512
LETTERS = 96
TASK_ROWS = 1 << 16


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_words(docs: DataFrame, *keep: str, text_col: str = "text", least: int = LEAST_LETTERS) -> DataFrame:
    """``(*keep, word)``: each run of at least ``least`` Latin letters in whole texts, with A to Z in lower case.

    Null and empty texts have none.
    """
    runs = F.regexp_extract_all(text_col, F.lit(f"[A-Za-z\u00C0-\u00FF]{{{least},}}"), 0)
    return docs.select(*keep, F.explode(runs).alias("word")).withColumn("word", _lower(F.col("word")))


def word_counts(words: DataFrame, letters: int = LEAST_LETTERS, occurrences: int = LEAST_OCCURRENCES) -> DataFrame:
    """``(word, n)``: how often each word occurs, without short and rare words."""
    return words.where(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= occurrences)


def _blocks(word: Column) -> Column:
    """The blocks of a word as ``(length, part, letters, longer)``: among words of its length or one more, and of one less."""
    found = []
    for longer in (0, 1):
        shorter = F.length(word) - longer
        first, second = F.floor(shorter / 3).cast("int"), F.floor(shorter * 2 / 3).cast("int")
        # The edit is in the last, the middle or the first third.
        kept = (F.left(word, second), F.concat_ws(" ", F.left(word, first), F.right(word, shorter - second)), F.right(word, shorter - first))
        found += [
            F.struct(shorter.alias("length"), F.lit(part).alias("part"), letters.alias("letters"), F.lit(longer).alias("longer"))
            for part, letters in enumerate(kept)
        ]
    return F.array(*found)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter stands in each word; capital letters with accents share counters with small ones."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    return np.bincount(owner * LETTERS + codes % LETTERS, minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(
        np.float32 if max(map(len, words), default=0) < 2_000 else np.float64
    )


def edit_place(a: str, b: str) -> int | None:
    """Where the only inserted, deleted or replaced letter stands that tells two words apart; None if more does."""
    if len(a) > len(b):
        a, b = b, a
    place = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return place if a != b and len(b) - len(a) < 2 and a[place + (len(a) == len(b)) :] == b[place + 1 :] else None


def _near(blocks: np.ndarray, parts: np.ndarray, longer: np.ndarray, words: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs of rows of one block whose words are one edit apart. Each pair of words comes up in one block only."""
    counts = letter_counts(words)
    squares = (counts**2).sum(axis=1)
    last = np.searchsorted(blocks, blocks, side="right")
    for start in range(0, len(words), ROWS):
        end = min(start + ROWS, len(words))
        for other in range(start, int(last[end - 1]), ROWS):
            to = min(other + ROWS, int(last[end - 1]))
            distance = squares[start:end, None] + squares[None, other:to] - 2 * counts[start:end] @ counts[other:to].T
            near = (distance <= 2.5) & (blocks[start:end, None] == blocks[None, other:to])
            near &= (longer[start:end, None] + longer[None, other:to]) < 2
            for i, j in zip(*(x.tolist() for x in np.nonzero(near))):
                i, j = i + start, j + other
                if i < j:
                    place = edit_place(words[i], words[j])
                    shorter = min(len(words[i]), len(words[j]))
                    if place is not None and parts[i] == 2 - (place >= shorter // 3) - (place >= shorter * 2 // 3):
                        yield i, j


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of sorted blocks, both ways. Rows are held until their block ends, some thousands at a time."""
    held: list[pa.RecordBatch] = []

    def pairs(table: pa.Table) -> pa.RecordBatch:
        blocks = table.column("block").to_numpy()
        same = np.diff(blocks) == 0
        rows = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False)) if len(blocks) else blocks
        table = table.take(pa.array(rows))
        words, counts = table.column("word").to_pylist(), table.column("n").to_pylist()
        found = list(_near(blocks[rows], table.column("part").to_numpy(), table.column("longer").to_numpy(), words))
        found += [(j, i) for i, j in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([words[i] for i, _ in found], pa.string()), pa.array([words[j] for _, j in found], pa.string()),
             pa.array([counts[j] for _, j in found], pa.int64())],
            names=["word", "near", "near_n"],
        )

    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= TASK_ROWS:
            table = pa.Table.from_batches(held).combine_chunks()
            changes = np.flatnonzero(np.diff(table.column("block").to_numpy()))
            if len(changes):
                yield pairs(table.slice(0, int(changes[-1]) + 1))
                table = table.slice(int(changes[-1]) + 1)
            held = table.to_batches()
    if held:
        yield pairs(pa.Table.from_batches(held).combine_chunks())


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: for each of the distinct words ``(word, n)``, those exactly one edit away.

    Each pair is reported both ways. Null and empty words are near none.
    """
    ship_library(words.sparkSession)
    dealt = words.where(F.length("word") > 0).select("word", "n", F.explode(_blocks(F.col("word"))).alias("at"))
    dealt = dealt.select(F.xxhash64("at.length", "at.part", "at.letters").alias("block"), "at.part", "at.longer", "word", "n")
    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(_pairs, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each of the distinct words ``(word, n)``.

    ``form`` is the commonest word one edit away (the first by code points among equals), if it
    occurs at least ``ratio`` times as often, else null; ``root`` is where the forms lead, the
    word itself if it has none; ``n_near`` counts the words one edit away. ``ratio`` is at least two.
    """
    words = durable(words.select("word", "n"))
    near = near_words(words).select("word", F.lit(None).cast("long").alias("n"), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")).alias("near"))
    own = words.select("*", F.lit(None).cast(near.schema["near"].dataType).alias("near"))
    best = own.unionByName(near).groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), F.min("near").alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    found = durable(best.select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", "n_near", F.when(common, -F.col("best.n")).alias("form_n")
    ))
    # Each form is much commoner than the word before, so chains are short, and every round doubles what it follows.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = durable(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
