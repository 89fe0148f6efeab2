"""Typed records: schemas from dataclasses, rows shaped into structs, rows rendered as text.

A record class declares field names and types in order; ``schema_of`` turns it into a
Spark ``StructType`` in declaration order (not alphabetical), and ``to_record`` builds a
struct column whose fields are matched by name, whatever the column order of the source.
"""

from __future__ import annotations

import dataclasses
import datetime
import decimal
import typing

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PY_TO_SPARK = {
    int: T.LongType(),
    str: T.StringType(),
    float: T.DoubleType(),
    bool: T.BooleanType(),
    bytes: T.BinaryType(),
    datetime.date: T.DateType(),
    datetime.datetime: T.TimestampType(),
    decimal.Decimal: T.DecimalType(38, 18),
}


def _spark_type(annotation) -> T.DataType:
    if isinstance(annotation, T.DataType):
        return annotation
    origin = typing.get_origin(annotation)
    args = typing.get_args(annotation)
    if origin is typing.Annotated:
        declared = [m for m in args[1:] if isinstance(m, T.DataType)]
        return declared[0] if declared else _spark_type(args[0])
    if type(None) in args:
        return _spark_type([a for a in args if a is not type(None)][0])
    if origin is list:
        return T.ArrayType(_spark_type(args[0]))
    return _PY_TO_SPARK[annotation]


def schema_of(record_class) -> T.StructType:
    """``StructType`` of a dataclass, fields in declaration order.

    ``int`` maps to 64-bit; use ``typing.Annotated[int, IntegerType()]`` for 32-bit fields.
    """
    hints = typing.get_type_hints(record_class, include_extras=True)
    fields = []
    for f in dataclasses.fields(record_class):
        fields.append(T.StructField(f.name, _spark_type(hints[f.name]), True))
    return T.StructType(fields)


def to_record(schema: T.StructType, sources: dict[str, Column | str] | None = None) -> Column:
    """A struct column with the fields of ``schema`` in its declared order.

    Each field takes the source column of the same name, or the one mapped to it in
    ``sources``, cast to the declared type. The struct is never NULL; NULL fields stay NULL.
    """
    sources = sources or {}
    parts = []
    for fld in schema.fields:
        src = sources.get(fld.name, fld.name)
        src = F.col(src) if isinstance(src, str) else src
        parts.append(src.cast(fld.dataType).alias(fld.name))
    return F.struct(*parts)


def join_fields(sep: str, *cols: Column | str, null_as: str = "") -> Column:
    """Join columns as text with ``sep``, writing NULL as ``null_as``."""
    return F.concat_ws(
        sep, *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_as)) for c in cols]
    )
