"""Document quality by a factorisation machine over words and the structure of a text.

Every pair of features has a weight: the product of two short vectors, one per feature. All
pairs together cost no more than the features alone, since the sum over pairs is half the
difference between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyflow.llm.batches import span_hashes, text_bytes, text_slices, word_spans
from tallyflow.llm.labelled import held_out, labelled_sample
from tallyflow.session import ship_library
from tallyflow.sources.tables import read_table

BUCKETS = 1 << 15
RANK = 8
EPOCHS = 6
ACCEPTED = 0.3
_ASCII = np.arange(256)
_KINDS = {
    "upper": (_ASCII >= 65) & (_ASCII <= 90),
    "digit": (_ASCII >= 48) & (_ASCII <= 57),
    "symbol": np.array([b > 32 and b < 128 and not chr(b).isalnum() and chr(b) not in ".,;:!?'\"-()" for b in range(256)]),
    "mark": np.array([chr(b) in ".,;:!?" for b in range(256)]),
    "line": _ASCII == 10,
    "wide": _ASCII >= 128,
}
STATISTICS = len(_KINDS) + 6


@dataclass
class Features:
    """Sparse features of some texts: for each entry its row, its feature and its value."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    size: int


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def features(texts: pa.Array) -> Features:
    """Hashed words by their share of the text, and statistics of its length, characters and repetition."""
    data, rows = text_bytes(texts)
    starts, ends, first = word_spans(data, rows)
    hashes = span_hashes(data, starts, ends)
    count = np.diff(first)
    row = np.repeat(np.arange(len(texts)), count)
    n_bytes, n_words = np.maximum(1, np.diff(rows)), np.maximum(1, count)

    pair, times = np.unique(row * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    word_row, word = pair // BUCKETS, pair % BUCKETS
    share = times / np.sqrt(np.bincount(word_row, times**2.0, minlength=len(texts)))[word_row]

    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    distinct = np.bincount(word_row, minlength=len(texts))
    statistics = [_sums(kind[data], rows) / n_bytes for kind in _KINDS.values()]
    statistics += [
        np.log(n_words) / 10, np.log(n_bytes) / 10, _sums(ends - starts, first) / n_words / 20,
        _sums(again, first) / n_words, distinct / np.minimum(n_words, BUCKETS), (count == 0).astype(float),
    ]
    dense = np.stack(statistics, axis=1) * 2
    return Features(
        np.concatenate([word_row, np.repeat(np.arange(len(texts)), STATISTICS)]),
        np.concatenate([word, np.tile(BUCKETS + np.arange(STATISTICS), len(texts))]),
        np.concatenate([share, dense.ravel()]),
        len(texts),
    )


@dataclass
class FactorisationMachine:
    """A constant, a weight for each feature, and a vector for each feature."""

    constant: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, x: Features) -> np.ndarray:
        """The probability of label 1 for each row, in time linear in its features."""
        linear = np.bincount(x.rows, self.weights[x.features] * x.values, minlength=x.size)
        pairs = np.zeros(x.size)
        for k in range(self.vectors.shape[1]):
            part = self.vectors[x.features, k] * x.values
            pairs += np.bincount(x.rows, part, minlength=x.size) ** 2 - np.bincount(x.rows, part**2, minlength=x.size)
        return 1 / (1 + np.exp(-np.clip(self.constant + linear + pairs / 2, -30, 30)))


def fit(texts: list[str], labels: list[int], epochs: int = EPOCHS, rank: int = RANK) -> FactorisationMachine:
    """Fit by adaptive gradient steps over small groups of texts; without two labels, a constant."""
    rng = np.random.default_rng(11)
    size = BUCKETS + STATISTICS
    mean = (sum(labels) + 0.5) / (len(labels) + 1)
    model = FactorisationMachine(float(np.log(mean / (1 - mean))), np.zeros(size), rng.normal(0, 0.05, (size, rank)))
    if len(set(labels)) < 2:
        return FactorisationMachine(model.constant, model.weights, np.zeros((size, rank)))
    groups = []
    for start in range(0, len(texts), 50):
        groups.append((features(pa.array(texts[start : start + 50])), np.array(labels[start : start + 50], float)))
    seen_weights, seen_vectors = np.full(size, 1e-3), np.full((size, rank), 1e-3)
    rate = np.where(np.arange(size) < BUCKETS, 0.05, 0.3)
    for _ in range(epochs):
        for i in rng.permutation(len(groups)):
            x, label = groups[i]
            error = (model.scores(x) - label) / x.size
            used, place = np.unique(x.features, return_inverse=True)
            slope = np.bincount(place, error[x.rows] * x.values) + 1e-6 * model.weights[used]
            seen_weights[used] += slope**2
            steps = [rate[used] * slope / np.sqrt(seen_weights[used])]
            for k in range(rank):
                vector = model.vectors[x.features, k]
                total = np.bincount(x.rows, vector * x.values, minlength=x.size)[x.rows]
                slope = np.bincount(place, error[x.rows] * x.values * (total - vector * x.values))
                slope += 1e-5 * model.vectors[used, k]
                seen_vectors[used, k] += slope**2
                steps.append(0.3 * rate[used] * slope / np.sqrt(seen_vectors[used, k]))
            model.constant -= 0.5 * float(error.sum())
            model.weights[used] -= steps[0]
            for k in range(rank):
                model.vectors[used, k] -= steps[k + 1]
    return model


def score(df: DataFrame, model: FactorisationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's probability of good quality; null texts count as empty.

    An existing column named ``score_col`` is replaced; all others are kept.
    """
    ship_library(df.sparkSession)
    df = df.drop(score_col)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                values = pa.array(shared.value.scores(features(part.column(text_col))))
                yield pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, score_col])

    return df.mapInArrow(run, StructType([*df.schema, StructField(score_col, DoubleType())]))


def quality_model(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """A model from a bounded sample of the labelled documents that are not held out (a fifth is)."""
    return fit(*labelled_sample(docs, labels.where(~held_out("doc_id", 5, 0)), "quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, quality_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", F.coalesce(held_out("doc_id", 5, 0), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )


def accepted(docs: DataFrame, model: FactorisationMachine, text_col: str = "text") -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns."""
    ship_library(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                yield part.filter(pa.array(shared.value.scores(features(part.column(text_col))) >= ACCEPTED))

    return docs.mapInArrow(run, docs.schema)
