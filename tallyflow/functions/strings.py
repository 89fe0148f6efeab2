"""The project's string length, ``strLen``, as a column expression and a SQL function.

``strLen(s)`` is 0 for NULL, the empty string and strings made only of whitespace (Java
``Character.isWhitespace``: space, tab, line breaks and the Unicode space separators
other than the no-break spaces); otherwise it is the number of UTF-16 code units of the
untrimmed string, so an emoji counts 2 and a CJK or precomposed accented letter 1.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLANK_PATTERN = r"^\p{javaWhitespace}*\z"

STR_LEN_SQL_BODY = (
    "CASE WHEN s IS NULL OR s RLIKE '^\\\\p{javaWhitespace}*\\\\z' THEN 0 "
    "ELSE CAST(octet_length(encode(s, 'UTF-16BE')) DIV 2 AS INT) END"
)


def str_len(text: Column | str) -> Column:
    """Column expression for ``strLen``; stays inside generated code."""
    text = F.col(text) if isinstance(text, str) else text
    utf16_units = (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")
    return F.when(text.isNull() | text.rlike(BLANK_PATTERN), F.lit(0)).otherwise(utf16_units)


def register_str_len(spark: SparkSession, name: str = "strLen") -> None:
    """Expose ``strLen`` to SQL as a temporary SQL function (no Python at run time)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {STR_LEN_SQL_BODY}"
    )
