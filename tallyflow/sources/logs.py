"""Parsers for the raw log tables the jobs receive: one text line per record.

Each parser adds typed columns and a ``reason`` column that is NULL for a valid line and
names the first problem otherwise, so that one pass feeds both the clean output and the
quarantine. All parsing is built-in expressions; no row enters Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.parsing import field, parse_fields, try_int32, try_iso_date
from tallyflow.functions.text import drop_trailing_cr, split_fields

SEARCH_FIELDS = ("date", "user_name", "word", "city", "platform", "version")


def parse_search_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Search log lines ``date TAB user_name TAB word TAB city TAB platform TAB version``.

    One trailing CR is dropped, extra fields are ignored and every field is kept exactly
    as written. Adds the six fields, ``n_fields``, ``event_date`` (a real ``yyyy-MM-dd``
    day, else NULL) and ``reason`` (NULL when the line is valid).
    """
    parts = split_fields(drop_trailing_cr(F.col(line_col)), "\t")
    parsed = lines.withColumn("_parts", parts)
    cols = [field(F.col("_parts"), i).alias(name) for i, name in enumerate(SEARCH_FIELDS)]
    parsed = parsed.select(
        "*", *cols, F.size("_parts").alias("n_fields")
    ).withColumn("event_date", try_iso_date(F.col("date")))
    reason = (
        F.when(F.col("n_fields") < 6, F.lit("fewer than 6 fields"))
        .when(F.col("event_date").isNull(), F.lit("date is not a real yyyy-MM-dd day"))
    )
    return parsed.withColumn("reason", reason).drop("_parts")


def valid(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed log whose line is valid."""
    return parsed.where(F.col("reason").isNull())


def invalid(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed log whose line is not valid, with the reason."""
    return parsed.where(F.col("reason").isNotNull())


def search_word(line: Column | str = "line") -> Column:
    """Third TAB field of a search line after dropping one trailing CR; NULL when absent."""
    line = F.col(line) if isinstance(line, str) else line
    return field(split_fields(drop_trailing_cr(line), "\t"), 2)


def parse_click_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Ad click lines ``date user_name ad_id [key=value ...]`` split on single spaces.

    Adds ``date``, ``user_name`` (empty after two spaces), ``ad_id``, ``n_fields`` and
    ``reason`` (NULL for a countable click: three or more fields, a non-empty user name
    and an ``ad`` + digits id).
    """
    parts = split_fields(F.col(line_col), " ")
    parsed = lines.withColumn("_parts", parts).select(
        "*",
        field(F.col("_parts"), 0).alias("date"),
        field(F.col("_parts"), 1).alias("user_name"),
        field(F.col("_parts"), 2).alias("ad_id"),
        F.size("_parts").alias("n_fields"),
    )
    reason = (
        F.when(F.col("n_fields") < 3, F.lit("fewer than 3 fields"))
        .when(F.col("user_name") == "", F.lit("empty user name"))
        .when(~F.col("ad_id").rlike(r"^ad[0-9]+\z"), F.lit("ad id is not 'ad' and digits"))
    )
    return parsed.withColumn("reason", reason).drop("_parts")


# Declared schema of a price-log line: ``date id price``.
PRICE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)


def parse_price_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``date id price`` lines parsed with ``PRICE_LOG_SCHEMA``: one trailing CR dropped,
    split on single spaces, extra fields ignored.

    Adds the schema's columns (NULL where a field is missing or does not parse) and
    ``reason`` (NULL when there are three fields, a 32-bit id and a decimal price).
    """
    parts = split_fields(drop_trailing_cr(F.col(line_col)), " ")
    parsed = lines.withColumn("_parts", parts).select(
        "*", *parse_fields(F.col("_parts"), PRICE_LOG_SCHEMA, strict=False), F.size("_parts").alias("n_fields")
    )
    reason = (
        F.when(F.col("n_fields") < 3, F.lit("fewer than 3 fields"))
        .when(F.col("id").isNull(), F.lit("id is not a 32-bit integer"))
        .when(F.col("price").isNull(), F.lit("price is not a decimal number"))
    )
    return parsed.withColumn("reason", reason).drop("_parts")


def parse_pair_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines of two space-separated 32-bit integers; extra fields ignored but kept in the line.

    Adds ``first``, ``second`` and ``reason`` (NULL when both parse).
    """
    parts = split_fields(F.col(line_col), " ")
    parsed = lines.withColumn("_parts", parts).select(
        "*",
        try_int32(field(F.col("_parts"), 0)).alias("first"),
        try_int32(field(F.col("_parts"), 1)).alias("second"),
        F.size("_parts").alias("n_fields"),
    )
    reason = (
        F.when(F.col("n_fields") < 2, F.lit("fewer than 2 fields"))
        .when(F.col("first").isNull() | F.col("second").isNull(), F.lit("not a 32-bit integer"))
    )
    return parsed.withColumn("reason", reason).drop("_parts")


def json_object(text: Column | str) -> Column:
    """The text parsed as a variant when it is one complete JSON object, else NULL.

    The parser ignores what follows a complete value, so the text is parsed as the first of
    two list elements: the second is only found if nothing else follows the object.
    """
    text = F.col(text) if isinstance(text, str) else text
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    braces = text.rlike(r"^\s*\{") & text.rlike(r"\}\s*\z")
    alone = (F.try_variant_get(listed, "$[1]", "string") == "end") & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(braces & alone, F.try_variant_get(listed, "$[0]", "variant"))


def json_field(obj: Column, path: str, type_name: str) -> Column:
    """A field of a parsed JSON object as ``type_name``; quoted digits convert to numbers, NULL otherwise."""
    return F.try_variant_get(obj, path, type_name)


PEOPLE_FIELDS = {"id": "bigint", "name": "string", "age": "bigint"}


def people_columns(obj: Column, fields: dict[str, str] = PEOPLE_FIELDS) -> list[Column]:
    """Typed people fields taken from a parsed JSON object."""
    return [json_field(obj, f"$.{name}", kind).alias(name) for name, kind in fields.items()]


def path_partition(path: Column | str, name: str) -> Column:
    """Value of the ``name=value`` directory segment of a file path, as text; NULL when absent."""
    path = F.col(path) if isinstance(path, str) else path
    value = F.regexp_extract(path, f"(?:^|/){name}=([^/]*)/", 1)
    return F.when(path.rlike(f"(?:^|/){name}=[^/]*/"), value)
