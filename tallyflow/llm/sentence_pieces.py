"""Encoding texts into SentencePiece ids, and ids into texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from tallyflow.llm.batches import text_slices
from tallyflow.llm.pieces import MARK, Pieces, pieces, read_model
from tallyflow.session import ship_library
from tallyflow.sources.tables import read_table

DECODED_ROWS = 64


def _added(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def _texts(encoder: Pieces, ids: np.ndarray, bounds: np.ndarray) -> Iterator[str]:
    """Decode a few lists at a time, so that the work arrays stay small."""
    for start in range(0, len(bounds) - 1, DECODED_ROWS):
        part = bounds[start : start + DECODED_ROWS + 1]
        yield from encoder.decode(ids[part[0] : part[-1]], part - part[0])


def encode(
    df: DataFrame,
    text_col: str = "text",
    ids_col: str = "piece_ids",
    model_path: str | None = None,
    restored_col: str | None = None,
) -> DataFrame:
    """Add the ids of each text's pieces, as the model's own library gives them without begin and end marks.

    Each task sorts the distinct words of some megabytes of text into a trie, encodes them in
    one depth-first walk and puts the texts together from them. Null and empty texts get an
    empty list. With ``restored_col``, the same task decodes the ids again, and this column
    tells whether that gives the text back. Existing columns of the added names are replaced;
    all others are kept.
    """
    ship_library(df.sparkSession)
    model = read_model(model_path)
    df = df.drop(ids_col, *[restored_col] if restored_col else [])
    added = [StructField(ids_col, ArrayType(IntegerType()))]
    if restored_col:
        added.append(StructField(restored_col, BooleanType()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pieces(model)
        for batch in batches:
            for part in text_slices(batch, text_col):
                texts = [x or "" for x in part.column(text_col).to_pylist()]
                found = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
                ids = np.frombuffer(b"".join(found), np.int32)
                part = _added(part, ids_col, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)))
                if restored_col:
                    same = [a == b.replace(MARK, " ") for a, b in zip(_texts(encoder, ids, ends), texts)]
                    part = _added(part, restored_col, pa.array(same, pa.bool_()))
                yield part

    return df.mapInArrow(run, StructType([*df.schema, *added]))


def decode(df: DataFrame, ids_col: str = "piece_ids", text_col: str = "decoded", model_path: str | None = None) -> DataFrame:
    """Add the text of each list of piece ids; null and empty lists give an empty text.

    What ``encode`` made comes back exactly, except that the mark character itself
    (U+2581) becomes a space. An existing column named ``text_col`` is replaced.
    """
    ship_library(df.sparkSession)
    model = read_model(model_path)
    df = df.drop(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pieces(model)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                lists = part.column(ids_col)
                bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                yield _added(part, text_col, pa.array(encoder.decode(ids, bounds), pa.string()))

    return df.mapInArrow(run, StructType([*df.schema, StructField(text_col, StringType())]))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding them gives the text back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode(docs, restored_col="restored").select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored"
    )
