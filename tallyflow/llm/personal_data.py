"""Personal data in texts, also where it is disguised, by its place in the original text.

Plain identifiers are found as they stand. A transducer then rewrites disguises: letters of
other alphabets that look Latin, invisible characters, spelled digits, and words for "@" and
".". It keeps for every rewritten piece where it came from, so that what is found in the
rewritten text is reported as a span of the original.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tallyflow.session import ship_library
from tallyflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = str.maketrans("", "", " ().-+")

# Cyrillic and Greek letters that look like the Latin letters below them.
_ALIKE = dict(zip(
    "авеікморстухѕјԁһԛԝАВЕІКМНОРСТУХЅЈαικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abeikmopctyxsjdhqwABEIKMHOPCTYXSJaikvoptuxABEZHIKMNOPTYX",
    strict=True,
))
# Fullwidth forms of the printable ASCII characters.
_ALIKE |= {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
# Characters without width.
_ALIKE |= dict.fromkeys("­​‌‍⁠﻿", "")

_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(_DIGITS) + ")"
_DISGUISE = re.compile(
    rf"(?P<at>[ ]?[\[({{<][ ]?(?:at|@)[ ]?[\])}}>][ ]?|[ ]at[ ](?=[a-z0-9-]{{1,63}}(?:[ ]dot[ ]|[ ]?[\[({{]dot)))"
    rf"|(?P<dot>[ ]?[\[({{<][ ]?(?:dot|\.)[ ]?[\])}}>][ ]?|(?<=[a-z0-9])[ ]dot[ ](?=[a-z0-9]))"
    rf"|(?P<digits>(?:\bplus[ ])?\b{_DIGIT}(?:[ -]{_DIGIT}){{2,}}\b)"
    rf"|(?P<alike>[{re.escape(''.join(_ALIKE))}])",
    re.IGNORECASE,
)
_HINT = re.compile(
    rf"[\[({{<] ?(?:at|dot|@|\.)|[ ]dot[ ]|\b{_DIGIT}[ -]{_DIGIT}[ -]{_DIGIT}\b|[{re.escape(''.join(_ALIKE))}]", re.IGNORECASE
)

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost emails without overlap, from each "@" outwards, so that long words take linear time."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            floor = domain.end()
            yield start, floor
        at = text.find("@", max(at + 1, floor))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """``(kind, start, end)`` of every plain identifier, by kind and place; kinds count as in ``KINDS``."""
    found = [(0, *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].translate(_NOT_DIGITS)
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(m[0].translate(_NOT_DIGITS)) <= 15]
    return found


def _rewritten(m: re.Match) -> str:
    if m.lastgroup == "at":
        return "@"
    if m.lastgroup == "dot":
        return "."
    if m.lastgroup == "alike":
        return _ALIKE.get(m[0], m[0])
    words = re.split("[ -]", m[0].lower())
    return ("+" if words[0] == "plus" else "") + "".join(_DIGITS[w] for w in words if w != "plus")


def disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show in the rewritten text, as spans of the original, unless a plain one covers them."""
    if not _HINT.search(text):
        return []
    pieces: list[str] = []
    ends, sources, changed = [0], [(0, 0)], []
    size = read = 0

    def add(piece: str, start: int, end: int) -> None:
        nonlocal size
        pieces.append(piece)
        size += len(piece)
        ends.append(size)
        sources.append((start, end))

    for m in _DISGUISE.finditer(text):
        add(text[read : m.start()], read, m.start())
        changed.append(size)
        add(_rewritten(m), *m.span())
        read = m.end()
    add(text[read:], read, len(text))
    if not changed:
        return []

    def source(place: int, last: bool) -> int:
        """Where the character at ``place`` begins in the original, or where it ends."""
        i = bisect_right(ends, place)
        start, end = sources[i]
        if end - start == ends[i] - ends[i - 1]:
            return start + place - ends[i - 1] + last
        return end if last else start

    taken = [sorted(span[1:] for span in plain if span[0] == kind) for kind in range(len(KINDS))]
    found = []
    for kind, start, end in identifiers("".join(pieces)):
        i = bisect_right(changed, end - 1)
        if not i or changed[i - 1] < start:
            continue
        span = source(start, False), source(end - 1, True)
        # The last plain one that begins no later is the only one that can cover it.
        at = bisect_right(taken[kind], (span[0], len(text)))
        if not at or taken[kind][at - 1][1] < span[1]:
            found.append((kind, *span))
    return found


_SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                    StructField("end", IntegerType()), StructField("plain", IntegerType())])
_ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.int32())])


def find_personal_data(df: DataFrame, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """Add the personal data of each whole text as spans ``(kind, start, end, plain)``.

    Offsets are code points, ``end`` exclusive; ``plain`` is 1 for identifiers that stand in
    the text as they are, 0 for disguised ones. Spans are sorted by kind (email, ip, card,
    phone), then place. Null and empty texts have none. An existing column named
    ``spans_col`` is replaced; all others are kept.
    """
    ship_library(df.sparkSession)
    df = df.drop(spans_col)

    def spans(text: str | None) -> list[dict]:
        plain = identifiers(text or "")
        both = sorted([(*span, 1) for span in plain] + [(*span, 0) for span in disguised(text or "", plain)])
        return [{"kind": KINDS[kind], "start": start, "end": end, "plain": p} for kind, start, end, p in both]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                values = pa.array([spans(x) for x in part.column(text_col).to_pylist()], pa.list_(_ARROW_SPAN))
                yield pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, spans_col])

    return df.mapInArrow(run, StructType([*df.schema, StructField(spans_col, ArrayType(_SPAN))]))


def mask(text: str) -> str:
    """The text with each piece of personal data replaced by its kind, as ``<email>``."""
    plain = identifiers(text)
    spans = sorted((start, end, kind) for kind, start, end in plain + disguised(text, plain))
    parts, read = [], 0
    for start, end, kind in spans:
        if start >= read:
            parts += [text[read:start], f"<{KINDS[kind]}>"]
        read = max(read, end)
    return "".join([*parts, text[read:]])


def masked(df: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with each piece of personal data in the text replaced by its kind, as ``<email>``.

    Spans that overlap are replaced as one, by the kind of the first. Null texts stay null, and
    all other columns stay as they are.
    """
    ship_library(df.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([None if x is None else mask(x) for x in part.column(text_col).to_pylist()], pa.string())
                yield part.set_column(part.schema.get_field_index(text_col), text_col, texts)

    return df.mapInArrow(run, df.schema)


def _written(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the personal data of every document, with a digest of the plain ones."""
    docs = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("personal_data", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    plain = F.filter("personal_data", lambda s: s["plain"] == 1)
    return docs.select("doc_id", *counts, F.sha2(_written(plain), 256).alias("base_sha256"), _written(F.col("personal_data")).alias("spans"))
