"""Toxic spans by a linear-chain conditional random field.

Each word is either clean or toxic. Its state depends on features of the word and on the
state before it. The probability of every word's state, given the whole text, comes from one
pass forward and one backward; a document's score and its offending spans are read off them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tallyflow.llm.batches import SYMBOLS, mixed, span_hashes, text_bytes, text_slices, word_spans
from tallyflow.llm.labelled import held_out, labelled_sample
from tallyflow.session import ship_library
from tallyflow.sources.tables import read_table

BUCKETS = 1 << 20
STEM_BYTES = (4, 5)
SPAN_PROBABILITY = 0.5
TOXIC = 0.7
BLOCK = 64
ROUNDS = 12
SAMPLE_CHARS = 6_000
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class Words:
    """The words of some texts: where each lies, the first word of each text, and three features of each word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    features: np.ndarray
    characters: np.ndarray


def words(texts: pa.Array) -> Words:
    """Words of letters and digits in lower case, with the whole word and its two stems as features."""
    data, rows = text_bytes(texts)
    low = _LOWER[data]
    if len(low):
        accented = np.concatenate([[False], data[:-1] == 0xC3]) & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
        low[accented] += 32
    starts, ends, first = word_spans(data, rows, SYMBOLS)
    columns = [span_hashes(low, starts, ends)]
    columns += [mixed(span_hashes(low, starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in STEM_BYTES]
    features = np.stack(columns, axis=1) % np.uint64(BUCKETS)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    offsets = np.repeat(characters[rows[:-1]], np.diff(first))
    return Words(characters[starts] - offsets, characters[ends] - offsets, first, features.astype(np.int64), characters)


def _normal(vector: np.ndarray) -> np.ndarray:
    return vector / vector.sum(axis=-1, keepdims=True)


def marginals(evidence: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each word is toxic, and the expected number of moves between states.

    ``evidence`` is each word's log odds from its features, ``moves[i, j]`` the weight of
    state j after state i; a text starts from the clean state. Texts are cut into blocks of
    64 words. The product of each block's steps carries both passes from block to block, so
    that one long text takes no longer than many short ones.
    """
    count = np.diff(first)
    blocks = -(-count // BLOCK)
    begin = np.concatenate([[0], np.cumsum(blocks)])
    total = int(begin[-1])
    if not total:
        return np.zeros(0), np.zeros((2, 2))
    place = np.arange(len(evidence)) + np.repeat(begin[:-1] * BLOCK - first[:-1], count)
    odds = np.ones(total * BLOCK)
    odds[place] = np.exp(np.clip(evidence, -30, 30))
    filled = np.zeros(total * BLOCK, dtype=bool)
    filled[place] = True
    steps = np.where(filled[:, None, None], moves[None], np.eye(2)[None])
    steps[:, :, 1] *= odds[:, None]
    steps = np.ascontiguousarray(steps.reshape(total, BLOCK, 2, 2).transpose(1, 0, 2, 3))

    def forward(vector: np.ndarray, step: np.ndarray) -> np.ndarray:
        return _normal(vector[:, :1] * step[:, 0] + vector[:, 1:] * step[:, 1])

    def backward(vector: np.ndarray, step: np.ndarray) -> np.ndarray:
        return _normal(step[:, :, 0] * vector[:, :1] + step[:, :, 1] * vector[:, 1:])

    product = np.broadcast_to(np.eye(2), (total, 2, 2))
    for step in steps:
        product = product[:, :, :1] * step[:, None, 0] + product[:, :, 1:] * step[:, None, 1]
        product = product / product.sum(axis=(1, 2), keepdims=True)
    enter, leave = np.tile([1.0, 0.0], (total, 1)), np.full((total, 2), 0.5)
    for i in range(1, int(blocks.max())):
        at = begin[:-1][blocks > i] + i
        enter[at] = forward(enter[at - 1], product[at - 1])
        at = begin[1:][blocks > i] - 1 - i
        leave[at] = backward(leave[at + 1], product[at + 1])

    before = np.empty((BLOCK, total, 2))
    vector = enter
    for k, step in enumerate(steps):
        before[k] = vector
        vector = forward(vector, step)
    toxic, expected = np.empty((BLOCK, total)), np.zeros((2, 2))
    vector, filled = leave, filled.reshape(total, BLOCK).T
    for k in range(BLOCK - 1, -1, -1):
        joint = before[k][:, :, None] * steps[k] * vector[:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        toxic[k] = joint[:, :, 1].sum(axis=1)
        expected += joint[filled[k]].sum(axis=0)
        vector = backward(vector, steps[k])
    return toxic.T.ravel()[place], expected


def word_labels(found: Words, labels: np.ndarray) -> np.ndarray:
    """Which words make the toxic texts toxic: the fewest features that explain them and hardly occur elsewhere."""
    row = np.repeat(np.arange(len(labels)), np.diff(found.first))
    pairs = np.unique(np.concatenate([column * len(labels) + row for column in found.features.T]))
    feature, text = pairs // len(labels), pairs % len(labels)
    clean = np.bincount(feature[labels[text] == 0], minlength=BUCKETS)
    open_texts, chosen = labels == 1, []
    while True:
        gain = np.bincount(feature[open_texts[text]], minlength=BUCKETS) - 10.0 * clean
        best = int(np.argmax(gain))
        if gain[best] < 2:
            break
        chosen.append(best)
        open_texts[text[feature == best]] = False
    return np.isin(found.features, chosen).any(axis=1) & (labels[row] == 1)


@dataclass
class ToxicityModel:
    """Weights of word features, of moves between states, and of what a document's score is made of."""

    weights: np.ndarray
    constant: float
    moves: np.ndarray
    document: np.ndarray

    def tag(self, found: Words) -> np.ndarray:
        evidence = self.constant + self.weights[found.features].sum(axis=1)
        return marginals(evidence, found.first, np.exp(self.moves))[0]

    def scores(self, toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_summary(toxic, first) @ self.document, -30, 30)))


def _summary(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Of each text: a constant, the likeliest toxic word, and how many words are likely toxic."""
    likely = np.concatenate([[0], np.cumsum(np.where(toxic >= 0.1, toxic, 0))])
    most = np.zeros(len(first) - 1)
    full = np.diff(first) > 0
    if full.any():
        most[full] = np.maximum.reduceat(toxic, first[:-1][full])
    return np.stack([np.ones(len(most)), most, np.log1p(likely[first[1:]] - likely[first[:-1]])], axis=1)


def fit(texts: list[str], labels: list[int], rounds: int = ROUNDS) -> ToxicityModel:
    """Fit the field on the words' labels, then the score on the documents'; without two labels, a constant."""
    label = np.array(labels, np.int64)
    mean = (label.sum() + 0.5) / (len(label) + 1)
    model = ToxicityModel(
        np.zeros(BUCKETS, np.float32), -4.0, np.array([[0.0, -1.0], [0.0, 0.0]]), np.array([np.log(mean / (1 - mean)), 0, 0])
    )
    if len(set(labels)) < 2:
        return model
    found = words(pa.array(texts, pa.large_string()))
    truth = word_labels(found, label).astype(np.int64)
    start = np.zeros(len(truth), dtype=bool)
    start[found.first[:-1][np.diff(found.first) > 0]] = True
    before = np.where(start, 0, np.concatenate([[0], truth[:-1]]))
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (before, truth), 1)
    squares, scale = np.full(BUCKETS, 1e-8), max(1, int(truth.sum()))
    move_squares, constant_square = np.full((2, 2), 1e-8), 1e-8
    for _ in range(rounds):
        evidence = model.constant + model.weights[found.features].sum(axis=1)
        toxic, expected = marginals(evidence, found.first, np.exp(model.moves))
        error = (truth - toxic) / scale
        slope = sum(np.bincount(column, error, minlength=BUCKETS) for column in found.features.T) - 1e-5 * model.weights
        squares += slope**2
        model.weights += (1.5 * slope / np.sqrt(squares) * (np.abs(slope) > 1e-7)).astype(np.float32)
        constant_square += error.sum() ** 2
        model.constant += 0.3 * error.sum() / np.sqrt(constant_square)
        slope = (seen_moves - expected) / scale
        slope[:, 0] = 0
        move_squares += slope**2
        model.moves += 0.3 * slope / np.sqrt(move_squares)
    x = _summary(model.tag(found), found.first)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ model.document, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3)
        model.document = model.document + np.linalg.solve(curve, x.T @ (label - p) - 0.05 * model.document)
    return model


def score(df: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``toxic_spans``.

    The spans are runs of words that are more likely toxic than not, as ``[start, end)`` in
    code points. Null and empty texts have no spans and the score of a text without any
    toxic word. Existing columns of these names are replaced; all others are kept.
    """
    ship_library(df.sparkSession)
    df = df.drop("score", "toxic_spans")
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                found = words(part.column(text_col))
                toxic = shared.value.tag(found)
                spans: list[list] = [[] for _ in range(part.num_rows)]
                at = np.flatnonzero(toxic >= SPAN_PROBABILITY)
                row = np.searchsorted(found.first, at, side="right") - 1
                for i, r in zip(at.tolist(), row.tolist()):
                    start, end = int(found.starts[i]), int(found.ends[i])
                    if spans[r] and toxic[i - 1] >= SPAN_PROBABILITY and i > found.first[r]:
                        spans[r][-1]["end"] = end
                    else:
                        spans[r].append({"start": start, "end": end})
                values = [pa.array(shared.value.scores(toxic, found.first)), pa.array(spans, pa.list_(_SPAN))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *values], names=[*part.schema.names, "score", "toxic_spans"]
                )

    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
    return df.mapInArrow(
        run, StructType([*df.schema, StructField("score", DoubleType()), StructField("toxic_spans", ArrayType(span))])
    )


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from a bounded sample of the labelled documents that are not held out (a third is)."""
    return fit(*labelled_sample(docs, labels.where(~held_out("doc_id", 3, 1)), "toxic", chars=SAMPLE_CHARS))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, whether it is toxic, and the offending spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", F.coalesce(held_out("doc_id", 3, 1), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"), "toxic_spans",
    )
