"""Spelling variants against comparisons of all pairs. All words are made up."""

from __future__ import annotations

import random

from tallyflow.llm import spelling

LETTERS = "aabceéÉÖöz"


def _edited(rng: random.Random, word: str) -> str:
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", rng.choice(LETTERS), rng.choice(LETTERS) + word[at]]) + word[at + 1 :]


def _near(a: str, b: str) -> bool:
    """Exactly one letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _brute(words: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in words if _near(a, b)] for a in words}
    best = {a: min(near[a], key=lambda b: (-words[b], b), default=None) for a in words}
    forms = {a: b if b and words[b] >= 10 * words[a] else None for a, b in best.items()}
    found = {}
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, words[word], len(near[word]), words.get(forms[word]))
    return found


def test_variants_equal_all_pairs(spark):
    rng, words = random.Random(7), {}
    for _ in range(60):
        word = "".join(rng.choices(LETTERS, k=rng.randint(1, 14)))
        for _ in range(15):
            words[word] = rng.choice([1, 2, 3, 20, 400, 5000, 60_000])
            word = _edited(rng, word) or "a"
    long = "ab" * 3000
    words |= {long: 1, long[:77] + "c" + long[78:]: 10, long + "a": 200}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = spelling.spelling_variants(table).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == _brute(words) and len(got) == len(words)


def test_blocks_larger_than_a_product(spark):
    words = {"begin" + a + b + "end": 2 for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {r["n_near"] for r in spelling.spelling_variants(table).collect()} == {50}


def test_words_of_texts(spark):
    rows = [(1, "Étudiants, ÉTUDIANTS x-ray", "x"), (2, None, "x"), (3, "", "x"), (None, "étudiants étudiants", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").drop("word")
    words = spelling.text_words(docs, "doc_id")
    assert sorted(r["word"] for r in words.collect()) == ["Étudiants", "Étudiants", "étudiants", "étudiants"]
    assert {tuple(r) for r in spelling.word_counts(words).collect()} == {("Étudiants", 2), ("étudiants", 2)}
    assert spelling.spelling_variants(spelling.word_counts(words.limit(0))).count() == 0
