"""Typed parsing of delimited fields, strict or permissive.

``parse_fields`` turns an array of text fields into typed columns by position. Strict mode
fails the job on the first bad line with ``raise_error`` (the classic behaviour of a
``split(...)[i]`` plus ``Integer.parseInt`` program); permissive mode yields NULL for a
missing or unparsable field. Both stay JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT32_PATTERN = r"^[+-]?[0-9]+\z"
INT64_PATTERN = INT32_PATTERN
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(parts: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) element of an array of fields, NULL when absent."""
    return F.get(_col(parts), index)


def try_int32(text: Column | str) -> Column:
    """Parse a decimal integer that fits in 32 bits; NULL otherwise."""
    text = _col(text)
    wide = F.when(text.rlike(INT32_PATTERN), text.try_cast("decimal(38,0)"))
    return F.when(
        wide.between(-2147483648, 2147483647), wide.cast("int")
    )


def try_int64(text: Column | str) -> Column:
    """Parse a decimal integer that fits in 64 bits; NULL otherwise."""
    text = _col(text)
    return F.when(text.rlike(INT64_PATTERN), text.try_cast("bigint"))


def try_double(text: Column | str) -> Column:
    """Parse a plain decimal number such as ``56.26``; NULL for ``n/a`` and other text."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def try_iso_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` naming a real calendar day; NULL for anything else."""
    text = _col(text)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(
        text.rlike(ISO_DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed
    )


_PARSERS = {
    T.IntegerType: try_int32,
    T.LongType: try_int64,
    T.DoubleType: try_double,
    T.DateType: try_iso_date,
}


def parse_value(text: Column, data_type: T.DataType) -> Column:
    """Parse one text field to ``data_type``; NULL where it does not parse."""
    if isinstance(data_type, T.StringType):
        return text
    for kind, parser in _PARSERS.items():
        if isinstance(data_type, kind):
            return parser(text)
    return text.try_cast(data_type)


def parse_fields(
    parts: Column | str,
    schema: T.StructType,
    strict: bool = True,
    positions: Sequence[int] | None = None,
) -> list[Column]:
    """Typed columns, one per schema field, taken from ``parts`` by position.

    Extra fields are ignored. In strict mode a missing field, or a field that does not
    parse, fails the query with a message naming the field; a NULL is only accepted for
    nullable fields that are present and parse. In permissive mode such fields are NULL,
    except that a non-nullable field still fails the query.
    """
    parts = _col(parts)
    positions = list(positions) if positions is not None else list(range(len(schema.fields)))
    cols = []
    for pos, fld in zip(positions, schema.fields):
        raw = field(parts, pos)
        value = parse_value(raw, fld.dataType)
        bad = raw.isNull() | value.isNull()
        if strict or not fld.nullable:
            message = F.concat(
                F.lit(f"cannot parse field '{fld.name}' at position {pos} from: "),
                F.coalesce(F.array_join(parts, " "), F.lit("NULL")),
            )
            value = F.when(bad, F.raise_error(message).cast(fld.dataType)).otherwise(value)
        cols.append(value.cast(fld.dataType).alias(fld.name))
    return cols


def all_parsed(parts: Column | str, schema: T.StructType, positions: Sequence[int] | None = None) -> Column:
    """True when every schema field is present in ``parts`` and parses to its type."""
    parts = _col(parts)
    positions = list(positions) if positions is not None else list(range(len(schema.fields)))
    ok = F.lit(True)
    for pos, fld in zip(positions, schema.fields):
        ok = ok & parse_value(field(parts, pos), fld.dataType).isNotNull()
    return ok
