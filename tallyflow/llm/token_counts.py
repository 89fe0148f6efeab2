"""Exact token counts of texts and of their prefixes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tallyflow.llm.batches import text_slices
from tallyflow.llm.pieces import pieces, read_model
from tallyflow.session import ship_library
from tallyflow.sources.tables import read_table

LIMIT = 4096


def count_tokens(df: DataFrame, text_col: str = "text", limit: int = LIMIT, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars`` to each row.

    ``n_tokens`` is what the model's library counts without begin and end marks.
    ``fitting_chars`` is the length of the longest prefix, in code points, that takes at most
    ``limit`` tokens; it comes from the counts of all prefixes, without encoding a cut text
    again. Null and empty texts have 0 of both. Existing columns of these names are replaced.
    """
    ship_library(df.sparkSession)
    model = read_model(model_path)
    df = df.drop("n_tokens", "fitting_chars")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = pieces(model)
        for batch in batches:
            for part in text_slices(batch, text_col):
                texts = [x or "" for x in part.column(text_col).to_pylist()]
                counts = [len(ids) // 4 for ids in counter.encode(texts)]
                fitting = [len(t) if n <= limit else counter.fitting(t, limit) for t, n in zip(texts, counts)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(counts, pa.int64()), pa.array(fitting, pa.int32())],
                    names=[*part.schema.names, "n_tokens", "fitting_chars"],
                )

    added = [StructField("n_tokens", LongType()), StructField("fitting_chars", IntegerType())]
    return df.mapInArrow(run, StructType([*df.schema, *added]))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it is over the limit of 4,096."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > LIMIT).alias("over_limit"), "fitting_chars",
    )
