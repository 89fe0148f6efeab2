"""Aggregates: filtered totals, gathered value lists and totals observed beside a job.

Lists of values per key are built from pre-aggregated ``(key, value) -> count`` pairs and
expanded with ``array_repeat`` at the end. The shuffle then carries at most one row per
distinct value of a key (map-side combined), so a hot key with a third of all rows costs
no more shuffle than a cold one; only the final list itself grows with the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyflow.operators.ranking import top_n_per_group


def filtered_total(df: DataFrame, value: str, condition: Column, name: str = "total") -> DataFrame:
    """One row: the 64-bit sum of ``value`` over rows meeting ``condition``; NULL if none."""
    return df.where(condition).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(keys..., value, n)``: how often each value occurs per key, NULL values included."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))


def expand_counts(pairs: Column, descending: bool = False) -> Column:
    """Turn ``array<struct<v, _n>>`` into the sorted multiset of ``v`` (NULLs first when ascending)."""
    ordered = F.sort_array(pairs, asc=not descending)
    return F.flatten(F.transform(ordered, lambda p: F.array_repeat(p["v"], p["_n"].cast("int"))))


def gathered_values(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str,
    descending: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """All values of each key as one sorted list, duplicates and NULLs kept.

    With ``limit``, only the first ``limit`` elements of the sorted list are kept (the
    largest ones when ``descending``); NULL values are then dropped first.
    """
    return lists_of_counts(value_counts(df, keys, value), keys, value, name, descending, limit)


def lists_of_counts(
    counted: DataFrame, keys: Sequence[str], value: str, name: str, descending: bool = False, limit: int | None = None
) -> DataFrame:
    """The sorted list of each key from its ``(keys..., value, _n)`` rows (see ``gathered_values``).

    With ``limit``, no key ships more than ``limit`` distinct values, nor a count above it.
    NULL then sorts last and counts 0, so a key with only NULL values keeps an empty list.
    """
    if limit is not None:
        order = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
        counted = top_n_per_group(counted, keys, [order], limit, rank_col=None)
        counted = counted.withColumn("_n", F.when(F.col(value).isNull(), 0).otherwise(F.least("_n", F.lit(limit))))
    pairs = F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n")))
    values = expand_counts(F.col("_pairs"), descending=descending)
    if limit is not None:
        values = F.slice(values, 1, limit)
    return counted.groupBy(*keys).agg(pairs.alias("_pairs")).select(*keys, values.alias(name))


def observed_totals(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to ``df``; they are filled in by the first action on it.

    Returns the observed DataFrame (to be written or otherwise consumed as usual) and the
    ``Observation`` whose ``get`` holds the metrics once that action has finished. The
    metrics are gathered in the same pass as the action, without a second read.
    """
    observation = Observation(name)
    observed = df.observe(observation, *[expr.alias(metric) for metric, expr in metrics.items()])
    return observed, observation
