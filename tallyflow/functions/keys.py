"""Composite keys: join two fields with a separator and cut them apart again.

The key is cut at the *first* separator, so the second part may itself contain the
separator (a search term ``a_b`` survives ``2026-03-05_a_b``) as long as the first part
cannot, which holds for ISO dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(first: Column | str, second: Column | str, sep: str = "_") -> Column:
    """``first || sep || second``; NULL if either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    second = F.col(second) if isinstance(second, str) else second
    return F.concat(first, F.lit(sep), second)


def key_part(key: Column | str, index: int, sep: str = "_") -> Column:
    """Part ``index`` (0 or 1) of a key cut at its first separator."""
    key = F.col(key) if isinstance(key, str) else key
    parts = F.split(key, "\\Q" + sep + "\\E", 2)
    return F.get(parts, index)
