"""Ranking: per-group top-N, global top-k and a distributed global numbering.

``top_n_per_group`` uses ``row_number`` over a window and a filter on it, which Spark
plans as ``WindowGroupLimit``: each map task keeps only the first N rows per group
before the shuffle, so a hot group never reaches a task whole.

``global_rank`` numbers every row of a large table in a total order without the
single-partition window that ``row_number().over(Window.orderBy(...))`` implies: a range
partitioned sort, a reliable checkpoint so that positions are computed once, per
partition row counts (one row per partition, broadcast) and a running offset. For SQL
``RANK`` values a seeded random tiebreak spreads a key repeated on many rows over several
partitions, and runs of equal keys crossing a partition boundary take their start from a
one-row-per-partition summary.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.session import durable, ship_library


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str | None = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in ``order_cols`` order, numbered 1..n.

    ``order_cols`` should break every tie; ``rank_col=None`` drops the number.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") <= n)
    if rank_col is None:
        return ranked.drop("_rn")
    return ranked.withColumnRenamed("_rn", rank_col)


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_cols`` order, numbered 1..k.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top k, and only those
    reach the final merge, so the numbering window sees at most ``k`` rows.
    """
    limited = df.orderBy(*order_cols).limit(k)
    window = Window.orderBy(*order_cols)
    return limited.withColumn(rank_col, F.row_number().over(window))


def _partition_offsets(staged: DataFrame) -> DataFrame:
    """``(_pid, _offset)``: rows in all earlier partitions; one row per partition."""
    sizes = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    return sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )


def _tied_positions(keys: list[str]):
    def positions(batches):
        # One call per partition, batches in sorted order. _pos is the row's position in
        # the partition, _before the position of the first row of its run of equal keys.
        position, last_key, run_start = 0, None, 0
        for pdf in batches:
            n = len(pdf)
            key_frame = pdf[keys]
            changed = key_frame.ne(key_frame.shift()).any(axis=1).to_numpy()
            if n:
                changed[0] = tuple(key_frame.iloc[0]) != last_key
            pos = pd.Series(range(position, position + n), index=pdf.index, dtype="int64")
            starts = pos.where(changed).ffill().fillna(run_start).astype("int64")
            if n:
                run_start = int(starts.iloc[-1])
                last_key = tuple(key_frame.iloc[-1])
            position += n
            yield pdf.assign(_pos=pos, _before=starts)

    return positions


def _run_starts(staged: DataFrame, keys: list[str]) -> DataFrame:
    """``(_pid, _offset, _lead)`` per partition, where ``_lead`` is the global position at
    which the run of equal keys that opens the partition started (possibly in an earlier
    partition). Computed from one summary row per partition, a bounded scan on the driver.
    """
    key = F.struct(*[F.col(k) for k in keys])
    summary = (
        staged.groupBy("_pid")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.min_by(key, F.col("_pos")).alias("first"),
            F.max_by(key, F.col("_pos")).alias("last"),
            F.max_by(F.col("_before"), F.col("_pos")).alias("last_run"),
        )
        .orderBy("_pid")
        .collect()
    )
    rows, offset, prev_last, prev_run_start = [], 0, None, 0
    for r in summary:
        first, last = tuple(r["first"]), tuple(r["last"])
        lead = prev_run_start if prev_last is not None and prev_last == first else offset
        prev_run_start = lead if first == last else offset + r["last_run"]
        rows.append((r["_pid"], offset, lead))
        prev_last = last
        offset += r["size"]
    return staged.sparkSession.createDataFrame(rows, "_pid int, _offset bigint, _lead bigint")


def global_rank(
    df: DataFrame,
    order_cols: Sequence[Column],
    rank_col: str = "rank",
    tie_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Number all rows of ``df`` by ``order_cols``, on tables of any size.

    Without ``tie_cols`` the order must be total and the result is the 1-based row
    position. With ``tie_cols`` (the non-NULL columns the order sorts on), rows equal in
    them share SQL ``RANK()`` values: 1 plus the number of rows before them.

    One range-partitioned sort orders the rows; positions are numbered inside each
    partition, the result is checkpointed so that positions are computed once, and one
    offset per partition (a broadcast of one row per partition) turns them into global
    ranks. With ties, a seeded random tiebreak in the range key spreads a key repeated on
    a large share of the rows over many partitions, and runs of equal keys that cross
    partition boundaries take the start of the run from a per-partition summary.

    The rows come back in rank order: the checkpointed partitions are in order, and joining
    the broadcast offsets leaves them so.
    """
    if not tie_cols:
        ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
        staged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_before",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33),
        )
        staged = durable(staged)
        ranked = staged.join(F.broadcast(_partition_offsets(staged)), "_pid")
        rank = F.col("_offset") + F.col("_before") + F.lit(1)
        return ranked.withColumn(rank_col, rank).drop("_pid", "_before", "_offset")

    keys = list(tie_cols)
    ship_library(df.sparkSession)
    spread = [*order_cols, F.col("_tiebreak")]
    ordered = (
        df.withColumn("_tiebreak", F.rand(seed=7919))
        .repartitionByRange(*spread)
        .sortWithinPartitions(*spread)
        .drop("_tiebreak")
        .withColumn("_pid", F.spark_partition_id())
    )
    schema = T.StructType(
        ordered.schema.fields + [T.StructField("_pos", T.LongType()), T.StructField("_before", T.LongType())]
    )
    staged = durable(ordered.mapInPandas(_tied_positions(keys), schema=schema))
    starts = _run_starts(staged, keys)
    ranked = staged.join(F.broadcast(starts), "_pid")
    rank = F.when(F.col("_before") == 0, F.col("_lead")).otherwise(F.col("_offset") + F.col("_before")) + F.lit(1)
    return ranked.withColumn(rank_col, rank).drop("_pid", "_pos", "_before", "_offset", "_lead")
