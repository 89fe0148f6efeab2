"""Joins beyond a plain equi-join: co-grouping, semi and flagged anti joins.

Every operator here is expressed with built-in joins and aggregates, so Catalyst picks
the strategy (broadcast hash join for small sides, sort-merge with adaptive skew
splitting otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.aggregates import expand_counts, value_counts


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str | None = None,
    right_name: str | None = None,
) -> DataFrame:
    """For every key of either side, the list of its left values and of its right values.

    Each side is first reduced to ``(key, value) -> count`` (combined map-side), the two
    are stacked and grouped by key in one shuffle, and the lists are expanded from the
    counts, sorted ascending with NULLs first. A hot key thus ships one row per distinct
    value, not one per occurrence. A key missing on one side gets an empty list there,
    never NULL; NULL values are kept as elements; a NULL key forms its own group.
    """
    left_name = left_name or left_value
    right_name = right_name or right_value
    left_type = left.schema[left_value].dataType.simpleString()
    right_type = right.schema[right_value].dataType.simpleString()
    left_counts = value_counts(left, [key], left_value)
    right_counts = value_counts(right, [key], right_value)
    tagged_left = left_counts.select(
        F.col(key).alias("_key"),
        F.struct(F.col(left_value).alias("v"), F.col("_n")).alias("_l"),
        F.lit(None).cast(f"struct<v:{right_type},_n:bigint>").alias("_r"),
    )
    tagged_right = right_counts.select(
        F.col(key).alias("_key"),
        F.lit(None).cast(f"struct<v:{left_type},_n:bigint>").alias("_l"),
        F.struct(F.col(right_value).alias("v"), F.col("_n")).alias("_r"),
    )
    grouped = tagged_left.unionByName(tagged_right).groupBy("_key").agg(
        F.collect_list("_l").alias("_ls"), F.collect_list("_r").alias("_rs")
    )
    return grouped.select(
        F.col("_key").alias(key),
        expand_counts(F.col("_ls")).alias(left_name),
        expand_counts(F.col("_rs")).alias(right_name),
    )


def _distinct_keys(keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    # Combined map-side; the aggregate's exchange on the key also serves the join.
    cols = [on] if isinstance(on, str) else list(on)
    return keys_df.select(*cols).distinct()


def semi_join(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df``; never multiplies rows."""
    return df.join(_distinct_keys(keys_df, on), on, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys_df`` (NULL keys never match)."""
    return df.join(_distinct_keys(keys_df, on), on, "left_anti")


def flagged_keys(listing: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct keys that have at least one row whose flag is true (NULL and false do not count)."""
    return listing.where(F.col(flag) == F.lit(True)).select(key).distinct()


def _flagged_side(listing: DataFrame, list_key: str, flag: str) -> DataFrame:
    return flagged_keys(listing, list_key, flag).withColumnRenamed(list_key, "_blocked_key")


def drop_flagged(
    df: DataFrame,
    listing: DataFrame,
    df_key: str | Column,
    list_key: str,
    flag: str,
) -> DataFrame:
    """Drop rows of ``df`` whose key is flagged true in ``listing`` (a blocklist).

    The listing is reduced to distinct flagged keys first, so a key listed twice never
    duplicates a row, and a key listed only with false or NULL passes. Spark picks a
    broadcast or a shuffle join by the size of the listing.
    """
    blocked = _flagged_side(listing, list_key, flag)
    key_col = F.col(df_key) if isinstance(df_key, str) else df_key
    return df.join(blocked, key_col == F.col("_blocked_key"), "left_anti")


def keep_flagged(
    df: DataFrame,
    listing: DataFrame,
    df_key: str | Column,
    list_key: str,
    flag: str,
) -> DataFrame:
    """Keep only rows of ``df`` whose key is flagged true in ``listing``."""
    blocked = _flagged_side(listing, list_key, flag)
    key_col = F.col(df_key) if isinstance(df_key, str) else df_key
    return df.join(blocked, key_col == F.col("_blocked_key"), "left_semi")


def mark_flagged(
    df: DataFrame,
    listing: DataFrame,
    df_key: str | Column,
    list_key: str,
    flag: str,
    name: str = "flagged",
) -> DataFrame:
    """``df`` with a boolean column ``name``: whether its key is flagged true in ``listing``.

    A left join to the distinct flagged keys, so rows are never multiplied; works on a
    stream joined to a static listing as well.
    """
    blocked = _flagged_side(listing, list_key, flag)
    key_col = F.col(df_key) if isinstance(df_key, str) else df_key
    joined = df.join(blocked, key_col == F.col("_blocked_key"), "left")
    return joined.withColumn(name, F.col("_blocked_key").isNotNull()).drop("_blocked_key")
