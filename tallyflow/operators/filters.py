"""Row filters driven by parameters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def allow_list_condition(allow: Mapping[str, Iterable[str] | None], columns: Iterable[str]) -> Column:
    """AND across fields, IN within one field; an absent or empty list allows everything.

    Values compare exactly (case, spaces and Unicode as written). Unknown column names
    are rejected rather than silently allowing every row.
    """
    known = set(columns)
    unknown = [name for name in allow if name not in known]
    if unknown:
        raise ValueError(f"allow-list names unknown columns: {unknown}")
    condition = F.lit(True)
    for name, values in allow.items():
        values = list(values or [])
        if values:
            condition = condition & F.col(name).isin(values)
    return condition


def allow_list_filter(df: DataFrame, allow: Mapping[str, Iterable[str] | None]) -> DataFrame:
    """Keep rows whose fields are each in their allow-list (literals, pushed into the scan plan)."""
    return df.where(allow_list_condition(allow, df.columns))
