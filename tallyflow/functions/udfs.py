"""Registering users' scalar functions for SQL, and one such function for search terms.

A user's Python function runs in Arrow batches (``useArrow``), which moves whole column
batches between the JVM and Python instead of one row at a time. Built-in expressions
remain the fast path; Python is for logic Spark lacks, such as full Unicode case folding.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.session import ship_library

_SPACES = re.compile(r"\s+")


def register_udf(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType | str) -> None:
    """Register ``fn`` (one value in, one value out) under ``name`` for SQL, Arrow-batched."""
    ship_library(spark)
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))


def normalize_term(term: str | None) -> str | None:
    """A search term in comparable form: NFKC-normalised, case-folded, spaces collapsed and trimmed."""
    if term is None:
        return None
    folded = unicodedata.normalize("NFKC", term).casefold()
    return _SPACES.sub(" ", folded).strip()
