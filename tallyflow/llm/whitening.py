"""Whitening of embeddings: projections on the main components, each scaled to variance one.

Vectors are rounded down to 1/256. Components come from the covariance of the distinct
rounded vectors, so copies weigh nothing. Two passes sum up over all of them, first the exact
means, then the products of centred vectors; only one number for each pair of dimensions
reaches the Spark driver, which takes the components out of that matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tallyflow.llm.eigen_intervals import greatest
from tallyflow.session import durable, ship_library
from tallyflow.sources.tables import read_table

COMPONENTS = 4
STEPS = 256


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know: of ``n`` distinct vectors, the sum of each dimension, and the components."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    #: The share of each component in the whole variance.
    explained: tuple[float, ...]
    #: The largest difference between the covariance of the whitened vectors and the identity.
    identity_error: float

    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])


def whole_vectors(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which lists are vectors of ``size`` finite numbers, and those as whole 256ths, rounded down."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    rows = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    values = column.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size) * STEPS
    finite = (np.abs(values) < 2.0**63).all(axis=1)
    return rows[finite], np.floor(values[finite]).astype(np.int64)


def _packed(column: str, size: int):
    """Vectors as bytes: two for each number if all are small, else eight."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found = whole_vectors(batch.column(column), size)
            small = (np.abs(found) < 2**15).all(axis=1).tolist()
            packed = [(x.astype("<i2") if fits else x).tobytes() for x, fits in zip(found, small)]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["vector"])

    return run


def _unpacked(batch: pa.RecordBatch, size: int) -> np.ndarray:
    vectors = batch.column(0).to_pylist()
    small = b"".join(x for x in vectors if len(x) == 2 * size)
    large = b"".join(x for x in vectors if len(x) == 8 * size)
    return np.concatenate([np.frombuffer(small, "<i2").astype(np.int64), np.frombuffer(large, "<i8")]).reshape(-1, size)


def _sums(size: int):
    """A task's number of vectors and the sum of each dimension, in two halves that cannot overflow."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, high, low = 0, np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            found = _unpacked(batch, size)
            n += len(found)
            high += (found >> 32).sum(axis=0)
            low += (found & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size)), pa.array(np.full(size, n)), pa.array(high), pa.array(low)], names=["i", "n", "high", "low"]
        )

    return run


def _products(mean: np.ndarray):
    """A task's sums of products of centred vectors, for each pair of dimensions once."""
    first, second = np.triu_indices(len(mean))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _unpacked(batch, len(mean)) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(first), pa.array(second), pa.array(total[first, second])], names=["i", "j", "total"]
        )

    return run


def whitening_model(df: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Components of a table's vectors; None without any vector.

    The vectors' length is the commonest in the table. Vectors that are null, of another
    length, or that hold null, infinite or undefined entries (or any of 2**55 and more) are
    left out. There are fewer components than asked for if the vectors vary in fewer directions.
    """
    ship_library(df.sparkSession)
    lengths = df.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("size")).count()
    length = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if not length:
        return None
    size = length["size"]
    vectors = durable(df.select(vector_col).mapInArrow(_packed(vector_col, size), "vector binary").distinct())
    halves = F.sum(F.col("high").cast("decimal(38,0)")), F.sum(F.col("low").cast("decimal(38,0)"))
    sums = vectors.mapInArrow(_sums(size), "i long, n long, high long, low long").groupBy("i").agg(F.sum("n"), *halves).orderBy("i").collect()
    if not sums or not sums[0][1]:
        return None
    n = sums[0][1]
    totals = tuple((int(row[2]) << 32) + int(row[3]) for row in sums)
    mean = np.array([total / n for total in totals])
    covariance = np.zeros((size, size))
    for i, j, total in vectors.mapInArrow(_products(mean), "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        covariance[i, j] = covariance[j, i] = total / n
    variances, found = greatest(covariance, components)
    scaled = found / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(variances))).max(initial=0.0)
    explained = tuple((variances / np.trace(covariance)).tolist()) if len(variances) else ()
    return Whitening(n, totals, found, variances, explained, float(error))


def whiten(
    df: DataFrame, model: Whitening | None, vector_col: str = "embedding", whitened_col: str = "whitened",
    deviation_col: str = "deviation",
) -> DataFrame:
    """The rows with a vector, with its projection on each component, scaled to variance one, as an array.

    ``deviation_col`` is the exact squared distance from the mean in steps of 1/256, times the
    square of the number of distinct vectors; null if that exceeds 64 bits. Rows without a valid
    vector (see ``whitening_model``) are dropped. Existing columns of the added names are replaced.
    """
    ship_library(df.sparkSession)
    df = df.drop(*[name for name in (whitened_col, deviation_col) if name != vector_col])
    added = [StructField(deviation_col, LongType()), StructField(whitened_col, ArrayType(DoubleType()))]
    schema = StructType([*df.schema, *added])
    if model is None:
        return df.sparkSession.createDataFrame([], schema)
    mean, scaled = model.mean(), model.components / np.sqrt(model.variances)
    # Products and sums of 64-bit numbers are right modulo 2**64, so results that fit are exact.
    n_low, sums_low = (np.array([x % 2**64 for x in values], np.uint64).view(np.int64) for values in ([model.n], model.sums))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = whole_vectors(batch.column(vector_col), len(mean))
            centred = found - mean
            deviation = ((found * n_low - sums_low) ** 2).sum(axis=1)
            too_large = (centred**2).sum(axis=1) * float(model.n) ** 2 > 2.0**63 * (1 - 1e-9)
            part = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(deviation, pa.int64(), mask=too_large), pa.array(list(centred @ scaled), pa.list_(pa.float64()))],
                names=schema.names,
            )

    return df.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per embedding and main component, with the share of the variance that the component explains."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening_model(vectors)
    explained = F.array(*map(F.lit, model.explained if model else ())).cast("array<double>")
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
