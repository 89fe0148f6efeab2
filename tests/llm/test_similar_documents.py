"""Similarity join and benchmark overlap, against comparisons of all pairs. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tallyflow.llm import benchmark_overlap, near_duplicates
from tallyflow.llm.components import components

SCHEMA = "doc_id long, text string, links string"


def _prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 8))) for _ in range(words)]


def _corpus() -> list[tuple]:
    rng, rows = random.Random(4), []
    for group in range(12):
        base = _prose(rng, 120)
        for _ in range(1 + group % 5):
            copy = list(base)
            for at in rng.sample(range(120), rng.randint(0, 4)):
                copy[at] = "changed" + str(rng.random())
            rows.append((len(rows), " ".join(copy), "x"))
    rows += [(len(rows), rows[3][1].upper(), None), (None, None, None), (500, "", "x"), (501, "", "x"), (502, " one  two ", "x"),
             (503, "one two", "x"), (None, "one two", "x"), (504, "word " * 20_000, "x")]
    return rows


def _brute(rows: list[tuple]) -> dict:
    """Class and number of links of each id, from all pairs."""
    sets = []
    for _, text, _ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    near = [[i != j and bool(a & b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min([label[i], *(label[j] for j, linked in enumerate(row) if linked)]) for i, row in enumerate(near)]
    least = {c: min((rows[i][0] for i in range(len(rows)) if label[i] == c and rows[i][0] is not None), default=None) for c in label}
    return {rows[i][0]: (least[label[i]], sum(near[i])) for i in range(len(rows)) if rows[i][0] is not None}


def test_classes_and_links_equal_all_pairs(spark):
    rows = _corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicates.similar_documents(docs, recall=0.9999).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got if r["doc_id"] is not None} == _brute(rows)


def test_buckets_beyond_a_task_are_split_without_losing_links(spark):
    rng = random.Random(9)
    base = _prose(rng, 200)
    rows = [(i, " ".join([*base[:150], f"n{i}", *base[150:]]), "x") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicates.similar_documents(docs, task_bucket=60).collect()
    assert {(r["class_id"], r["n_links"]) for r in got} == {(0, 299)}


def test_no_member_of_a_large_group_of_near_copies_is_left_without_a_link(spark):
    rng, rows = np.random.default_rng(5), []
    for group in range(20):
        sketches = np.tile(rng.integers(0, 2**32, near_duplicates.TOKENS, dtype=np.uint32), (600, 1))
        changed = rng.random(sketches.shape) < 0.1
        sketches[changed] = rng.integers(0, 2**32, int(changed.sum()), dtype=np.uint32)
        rows += [(group * 600 + i, sketch.tobytes()) for i, sketch in enumerate(sketches)]
    classes = spark.createDataFrame(rows, "key long, sketch binary")
    links = near_duplicates._candidate_links(classes, 0.8, 0.99, task_bucket=50)
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert [len({roots.get(group * 600 + i, -i) for i in range(600)}) for group in range(20)] == [1] * 20


def test_groups_of_many_blocks_are_connected_as_by_all_pairs(spark):
    """Chains, where each text is linked to its neighbours only, and near copies of one text, in tiny blocks."""
    rng, rows = random.Random(12), []
    for _ in range(6):
        text = _prose(rng, 130)
        for step in range(25):
            rows.append((len(rows), " ".join(text), "x"))
            for at in rng.sample(range(130), rng.randint(2, 4)):
                text[at] = f"step{step}n{rng.random()}"
    base = _prose(rng, 130)
    for _ in range(80):
        copy = [w if rng.random() > 0.015 else f"other{rng.random()}" for w in base]
        rows.append((len(rows), " ".join(copy), "x"))
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = {i: c for i, (c, _) in _brute(rows).items()}
    assert 7 <= len(set(expected.values())) < len(rows)
    for shared in (0, 2):
        got = near_duplicates._matched(docs, "doc_id", "text", 0.8, 0.9999, 5, 20_000, count=False, block=4, shared=shared)
        assert {r["id"]: r["class_id"] for r in got.collect()} == expected


def test_one_of_each_group_stays_with_all_columns(spark):
    rows = _corpus()
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, SCHEMA))
    classes = {c for c, _ in _brute(rows).values()}
    assert kept.columns == ["doc_id", "text", "links"]
    assert {r["doc_id"] for r in kept.collect()} - {None} == classes


def test_duplicates_are_told_by_id_and_text(spark):
    first, other, third = (" ".join(_prose(random.Random(i), 60)) for i in range(3))
    rows = [(1, first, "x"), (2, first, "x"), (2, other, "x"), (None, first + " end", "x"), (None, third, "x"), (None, third + " end", "x")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["text"]) for r in kept if r["doc_id"]} == {(1, first), (2, other)}
    assert [r["text"].removesuffix(" end") for r in kept if r["doc_id"] is None] == [third]


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.similar_documents(docs).count() == 0
    assert benchmark_overlap.benchmark_overlaps(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_benchmark_passages_are_found_with_two_words_of_thirteen_replaced(spark):
    rng = random.Random(2)
    items = [_prose(rng, n) for n in (30, 13, 9, 5)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(7, None), (0, " ".join(items[0]))], "item_id long, text string")
    changed = [w if i % 13 not in (4, 9) else "other" for i, w in enumerate(items[0])]
    broken = [w if i % 4 else "other" for i, w in enumerate(items[0])]
    texts = [
        [*_prose(rng, 40), *items[0], *_prose(rng, 5)], [*_prose(rng, 3), *changed], [*_prose(rng, 50), *broken, *_prose(rng, 9)],
        [x.upper() + "," for x in items[1]], [*items[2], "end"], items[3], _prose(rng, 300), items[0][10:25],
    ]
    docs = spark.createDataFrame([(i, " ".join(x), "x") for i, x in enumerate(texts)] + [(None, None, "x"), (None, " ".join(items[1]), "x")], SCHEMA)
    found = benchmark_overlap.benchmark_overlaps(docs, benchmark)
    got = {(r["doc_id"], r["item_id"]): (r["matched_words"], r["first_word"]) for r in found.collect()}
    assert got == {(0, 0): (30, 40), (1, 0): (26, 3), (3, 1): (13, 0), (4, 2): (9, 0), (5, 3): (5, 0), (7, 0): (15, 0), (None, 1): (13, 0)}
    kept = benchmark_overlap.without_benchmark(docs, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {2, 6, None}
    assert kept.where(F.col("doc_id").isNull()).count() == 1


def test_overlaps_equal_comparisons_at_every_place(spark):
    rng = random.Random(21)
    items = [_prose(rng, n) for n in (5, 7, 8, 8, 9, 9, 10, 13, 20, 4)]
    texts = []
    for item in items:
        for _ in range(12):
            copy = list(item)
            for at in rng.sample(range(len(item)), rng.randint(0, 2)):
                copy[at] = f"other{rng.random()}"[:9]
            texts.append([*_prose(rng, rng.randint(0, 9)), *copy, *_prose(rng, rng.randint(0, 9))])

    def overlaps(text: list[str], item: list[str]) -> bool:
        window = min(13, len(item))
        least = window - (window * 2 // 13 if len(item) >= 8 else 0)
        for start in range(-len(item), len(text)):
            agree = [0 <= start + k < len(text) and text[start + k] == word for k, word in enumerate(item)]
            inside = [0 <= start + k < len(text) for k in range(len(item))]
            if any(sum(agree[k : k + window]) >= least and all(inside[k : k + window]) for k in range(len(item) - window + 1)):
                return len(item) >= 5
        return False

    clean = [[word.replace(".", "") for word in text] for text in texts]
    docs = spark.createDataFrame([(i, " ".join(text), "x") for i, text in enumerate(clean)], SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_overlap.benchmark_overlaps(docs, benchmark).collect()}
    assert got == {(i, k) for i, text in enumerate(clean) for k, item in enumerate(items) if overlaps(text, item)}
