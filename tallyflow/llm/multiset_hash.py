"""Document fingerprints that add up: hashes of multisets of paragraphs.

A fingerprint is the sum of one wide vector per paragraph, each number modulo a power of
two. The order of paragraphs does not matter, and adding or subtracting a paragraph's
vector inserts or deletes it without reading the rest. The first numbers tell multisets
apart. The others are many small counters, to which each short run of words adds random
bits, so that the angle between two fingerprints tells how many runs they share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 4
COUNTERS = 16
#: Where a run of words ends: before words that begin with some letters, and at line ends and punctuation, full-width
#: marks too. So texts are cut alike wherever they are alike, and a run has three or four words.
RUN_ENDS = r" (?=[aeiouAEIOU])|[\r\n.!?,;:\u3001-\u3002\uFF01-\uFF1F]+"
_EXACT_MASK = (1 << 62) - 1
_SHIFTS = (0, 11, 22, 33, 44)
_COUNTER = (1 << 10) - 1
_COUNTERS_MASK = sum(_COUNTER << shift for shift in _SHIFTS)
_ONES = sum(1 << shift for shift in _SHIFTS)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses ``value`` many times but computes it once."""
    return F.transform(F.array(value), use)[0]


def _paragraph_sums(paragraphs: Column) -> list[Column]:
    """Sums over all paragraphs of other random bits for each number."""
    def add(i: int) -> Callable[[Column, Column], Column]:
        return lambda total, text: (total + F.xxhash64(F.lit(i), text).bitwiseAND(F.lit(_EXACT_MASK))).bitwiseAND(F.lit(_EXACT_MASK))

    return [F.aggregate(paragraphs, F.lit(0).cast("long"), add(i)) for i in range(EXACT)]


def _run_sums(hashes: Column) -> Column:
    """Sums over all runs of one random bit for each counter, without carries between counters.

    A hash has bits for eleven numbers: those at the counters' places after so many shifts.
    """
    def add(shift: int) -> Callable[[Column, Column], Column]:
        return lambda total, h: (total + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(_ONES))).bitwiseAND(F.lit(_COUNTERS_MASK))

    def sums(both: Column) -> Column:
        return F.array(*[F.aggregate(both[i // 11], F.lit(0).cast("long"), add(i % 11)) for i in range(COUNTERS)])

    return _once(F.array(hashes, F.transform(hashes, lambda h: F.xxhash64(h))), sums)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of longs: exact sums, counters, and the number of runs.

    Paragraphs end at line breaks, runs as ``RUN_ENDS`` says; empty ones are left out. Null and
    empty texts have a fingerprint of zeros.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.array_remove(F.split(text, r"[\r\n]+"), "")
    runs = F.transform(F.array_remove(F.split(text, RUN_ENDS), ""), lambda run: F.xxhash64(run))
    return F.concat(
        _once(paragraphs, lambda found: F.array(*_paragraph_sums(found))),
        _once(runs, lambda found: F.concat(_run_sums(found), F.array(F.size(found).cast("long")))),
    )


def inserted(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both texts together."""
    def part(start: int, size: int, mask: int) -> Column:
        both = F.slice(a, start, size), F.slice(b, start, size)
        return F.zip_with(*both, lambda x, y: (x + y).bitwiseAND(F.lit(mask)))

    count = F.element_at(a, -1) + F.element_at(b, -1)
    return F.concat(part(1, EXACT, _EXACT_MASK), part(EXACT + 1, COUNTERS, _COUNTERS_MASK), F.array(count))


def deleted(a: Column, b: Column) -> Column:
    """The fingerprint of the first text without the paragraphs of the second, which it must hold."""
    def part(start: int, size: int, mask: int, spare: int) -> Column:
        # The unused bit above each number is set first, so that no number borrows from the next.
        both = F.slice(a, start, size), F.slice(b, start, size)
        return F.zip_with(*both, lambda x, y: (x.bitwiseOR(F.lit(spare)) - y).bitwiseAND(F.lit(mask)))

    count = F.element_at(a, -1) - F.element_at(b, -1)
    return F.concat(
        part(1, EXACT, _EXACT_MASK, 1 << 62), part(EXACT + 1, COUNTERS, _COUNTERS_MASK, _ONES << 10), F.array(count)
    )


def _centred(fingerprint: Column) -> Column:
    """How far each counter is from half the number of runs, which unrelated runs give on average."""
    half = F.floor(F.element_at(fingerprint, -1) / 2) - _COUNTER // 2
    packed = F.slice(fingerprint, EXACT + 1, COUNTERS)
    fields = F.transform(packed, lambda x: F.array(*[F.shiftright(x, s) for s in _SHIFTS]))
    return F.transform(F.flatten(fields), lambda x: ((x - half).bitwiseAND(F.lit(_COUNTER)) - _COUNTER // 2).cast("double"))


def _dot(x: Column, y: Column) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)


def likeness(a: Column, b: Column) -> Column:
    """Cosine of the angle between two fingerprints' counters, from 0 to 1; 1 if they are equal.

    About the share of common runs of words, with a standard error of 0.11 for unrelated texts.
    """
    def cosine(xy: Column) -> Column:
        size = F.sqrt(_dot(xy[0], xy[0]) * _dot(xy[1], xy[1]))
        return F.when(size == 0, 0.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), _dot(xy[0], xy[1]) / size)))

    return F.when(a == b, 1.0).otherwise(_once(F.array(_centred(a), _centred(b)), cosine))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal digits, 16 for each number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint; an existing column of that name is replaced, all others are kept."""
    return docs.withColumn(name, fingerprint(F.col(text_col)))
