"""Text column expressions: cutting documents into lines and lines into tokens.

Tokenising follows the classic Java ``String.split`` rule that word-count jobs are
written against: leading and inner empty tokens are kept (two spaces give an empty
word), trailing empty tokens are dropped, an empty string gives one empty token and a
string of separators alone gives none. Everything here is a built-in Spark expression,
so it runs inside whole-stage code generation on batch and streaming DataFrames alike.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, CR or LF; CRLF counts as one break.
LINE_BREAK = r"\r\n|\r|\n"

def _empty_strings() -> Column:
    return F.array().cast("array<string>")

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

def java_split(text: Column | str, sep: str = " ") -> Column:
    """Split on a literal separator with Java ``String.split`` semantics (array<string>).

    ``"a  b"`` gives ``["a", "", "b"]``, ``" a"`` gives ``["", "a"]``, ``"a b  "`` gives
    ``["a", "b"]``, ``""`` gives ``[""]`` and ``"  "`` gives ``[]``. NULL stays NULL.
    """
    text = _col(text)
    pattern = re.escape(sep)
    stripped = F.regexp_replace(text, f"(?:{pattern})+\\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", _empty_strings())
        .otherwise(F.split(stripped, pattern, -1))
    )

def split_fields(text: Column | str, sep: str) -> Column:
    """Split on a literal separator keeping every field, trailing empty ones included."""
    return F.split(_col(text), re.escape(sep), -1)

def drop_trailing_cr(text: Column | str) -> Column:
    """Remove one carriage return at the very end of a line, if present."""
    return F.regexp_replace(_col(text), "\\r\\z", "")

def split_lines(content: Column | str) -> Column:
    """Cut a whole document into its lines (array<string>), without the breaks.

    A final break adds no empty line, empty lines inside are kept and an empty document
    has no lines.
    """
    content = _col(content)
    body = F.regexp_replace(content, f"(?:{LINE_BREAK})\\z", "")
    return F.when(content == "", _empty_strings()).otherwise(F.split(body, LINE_BREAK, -1))

def flatten_newlines(content: Column | str, literal: bool = False) -> Column:
    """Turn a document into one line.

    By default every CRLF, CR or LF becomes one space. With ``literal=True`` each CR
    becomes a space and each LF is deleted, which equals the default on CRLF files but
    glues words together in LF-only files.
    """
    content = _col(content)
    if literal:
        return F.regexp_replace(F.regexp_replace(content, "\\r", " "), "\\n", "")
    return F.regexp_replace(content, LINE_BREAK, " ")

def words_of_document(content: Column | str) -> Column:
    """All space-separated words of all lines of a document, as one array."""
    return F.flatten(F.transform(split_lines(content), lambda line: java_split(line, " ")))
